-- Sold value against target per seller and month, and for the year to date.
SELECT *, CAST(sum(meta) OVER to_date AS DECIMAL(28, 2)) AS meta_ytd,
       CAST(sum(realizado) OVER to_date AS DECIMAL(28, 2)) AS realizado_ytd,
       realizado::DOUBLE / nullif(meta, 0)::DOUBLE AS attainment
FROM (SELECT sales_month, user_id, ${money_sum: meta} AS meta, ${money_sum: realizado} AS realizado
      FROM ${current_sales} WHERE sales_month IS NOT NULL GROUP BY ALL)
WINDOW to_date AS (PARTITION BY user_id, year(sales_month) ORDER BY sales_month)
