-- The sales table after every pull of the sheet has inserted, updated and deleted in it.
-- A row still counts if its sale is in every later pull.
WITH sales AS (SELECT * EXCLUDE (user_label, channel_label, pipeline_label) FROM ${sales_per_pull}),
unbroken AS (
    SELECT * FROM sales
    QUALIFY dense_rank() OVER (ORDER BY pulled_at DESC)
          = row_number() OVER (PARTITION BY sale_id ORDER BY pulled_at DESC)
)
SELECT sale_id, arg_max(COLUMNS(* EXCLUDE (sale_id, pulled_at)), pulled_at)
FROM unbroken GROUP BY sale_id
