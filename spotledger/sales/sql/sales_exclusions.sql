-- The sheet rows that never reach the sales table, each with its reason.
SELECT row_id, pulled_at, sale_id, reason FROM ${screened_sheet} WHERE reason IS NOT NULL
