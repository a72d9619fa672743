-- The sheet's sales against the installments of won deals, by month and channel.
WITH reported AS (
    SELECT sales_month, channel_id, ${money_sum: realizado} AS sheet_value
    FROM ${current_sales} WHERE sales_month IS NOT NULL GROUP BY ALL
), billed AS (
    SELECT ${month_of: duedate} AS sales_month, channel_id, ${money_sum: u.netvalue} AS dues_value
    FROM stored_dues u JOIN stored_deals USING (main_id)
    WHERE iswon AND duedate IS NOT NULL GROUP BY ALL
)
SELECT coalesce(r.sales_month, b.sales_month) AS sales_month,
       coalesce(r.channel_id, b.channel_id) AS channel_id, sheet_value, dues_value,
       CAST(coalesce(sheet_value, 0) - coalesce(dues_value, 0) AS DECIMAL(28, 2)) AS difference
FROM reported r
FULL JOIN billed b ON r.sales_month = b.sales_month AND r.channel_id IS NOT DISTINCT FROM b.channel_id
