-- The newest delivery of each deal.
SELECT * EXCLUDE (record_id) FROM ${deal_rows}
QUALIFY row_number() OVER (
    PARTITION BY main_id ORDER BY lastupdatedate DESC NULLS LAST, record_id) = 1
