-- The sales rows of the latest pull, with their month.
SELECT *, CASE WHEN regexp_full_match(mes_ano, '\d\d/\d{4}') AND mes_ano NOT LIKE '%0000'
               THEN try_strptime(mes_ano, '%m/%Y')::DATE END AS sales_month
FROM ${sales_per_pull}
WHERE pulled_at = (SELECT max(pulled_at) FROM sales_sheet)
