-- What the sketches of active clients estimate.
WITH deals AS (
    SELECT *, ${month_of: criacao_data} AS deal_month
    FROM stored_deals WHERE organization_id IS NOT NULL AND criacao_data IS NOT NULL
)
SELECT report_month, pipeline_id, count(*) AS deal_count,
       count(DISTINCT organization_id) AS active_clients
FROM (SELECT DISTINCT deal_month AS report_month FROM deals)
JOIN deals ON deal_month BETWEEN report_month - INTERVAL 17 MONTH AND report_month
GROUP BY ALL
