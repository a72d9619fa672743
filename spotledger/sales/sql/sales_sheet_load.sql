-- The sales table made from the current sheet: relabeled, screened, looked up and typed.
SELECT * EXCLUDE (pulled_at, user_label, channel_label, pipeline_label, sales_month)
FROM ${current_sales}
