-- The repair, applied to the merged tables in the place of the stored ones.
WITH merged_deals AS ${deal_sync}, merged_dues AS ${dues_sync}, merged_items AS ${proposal_item_sync}
SELECT * FROM (
    WITH stored_deals AS (FROM merged_deals), stored_dues AS (FROM merged_dues),
         stored_items AS (FROM merged_items)
    SELECT * FROM ${dues_repair}
)
