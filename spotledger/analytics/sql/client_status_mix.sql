-- The monthly business that comes from new, repeated, seasonal and recurring clients.
SELECT *, deal_count / sum(deal_count) OVER (PARTITION BY deal_month, pipeline_id) AS deal_share
FROM (SELECT ${month_of: criacao_data} AS deal_month, pipeline_id, deal_status,
             count(*) AS deal_count, count(*) FILTER (iswon) AS won_deals,
             ${money_sum: CASE WHEN iswon THEN netvalue END} AS won_netvalue
      FROM stored_deals JOIN ${deal_status_strict} USING (main_id)
      WHERE criacao_data IS NOT NULL GROUP BY ALL)
