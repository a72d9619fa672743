-- The basket after deals, dues and items are synced and the dues repaired.
WITH repaired_dues AS ${synced_and_repaired_dues}, synced_items AS ${proposal_item_sync}
SELECT * FROM (
    WITH stored_dues AS (FROM repaired_dues), stored_items AS (FROM synced_items)
    SELECT * FROM ${basket_rebuild}
)
