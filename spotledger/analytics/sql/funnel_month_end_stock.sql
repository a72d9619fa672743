-- How many deals, and how much value, stood in each funnel step at every month's end.
WITH moves AS ${step_moves},
months AS (
    SELECT unnest(generate_series(date_trunc('month', min(enterdate)), max(enterdate),
                                  INTERVAL 1 MONTH))::DATE AS stock_month
    FROM moves
)
SELECT stock_month, pipelinestep_id, count(*) AS deal_count,
       count(*) FILTER (enterdate >= stock_month) AS entered_in_month,
       coalesce(sum(value), 0) AS stock_value
FROM months JOIN moves ON enterdate < stock_month + INTERVAL 1 MONTH
WHERE left_at IS NULL OR left_at >= stock_month + INTERVAL 1 MONTH
GROUP BY ALL
