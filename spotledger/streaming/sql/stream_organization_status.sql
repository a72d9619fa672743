-- Every organization's client status after the delivered deals have streamed through.
WITH merged_deals AS ${deal_sync}
SELECT * EXCLUDE (unknown_deals)
FROM (WITH stored_deals AS (FROM merged_deals) SELECT * FROM ${organization_status})
