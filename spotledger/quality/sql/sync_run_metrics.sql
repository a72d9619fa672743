-- How many rows of each large table a sync would insert, update or leave alone.
(WITH stored AS (FROM stored_deals), delivered AS ${incoming_deals}, merged AS ${deal_sync}
 SELECT 'deals' AS table_name, * FROM ${merge_counts: main_id})
UNION ALL
(WITH stored AS (FROM stored_dues), delivered AS ${incoming_dues}, merged AS ${dues_sync}
 SELECT 'dues', * FROM ${merge_counts: dues_id})
UNION ALL
(WITH stored AS (FROM stored_items), delivered AS ${incoming_items}, merged AS ${proposal_item_sync}
 SELECT 'proposal_items', * FROM ${merge_counts: item_id})
UNION ALL
(WITH stored AS (FROM stored_organizations), delivered AS ${incoming_organizations},
      merged AS ${organization_sync}
 SELECT 'organization', * FROM ${merge_counts: organization_id})
