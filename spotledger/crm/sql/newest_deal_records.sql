-- The newest record of each delivered deal.
SELECT * FROM ${dated_feed: deal_feed}
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY edited_at DESC NULLS LAST, record_id) = 1
