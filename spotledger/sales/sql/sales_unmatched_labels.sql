-- Seller, platform and funnel labels that match nothing, with the sales left unassigned.
WITH sales AS ${current_sales}
SELECT lookup_kind, nullif(text, '') AS label, count(*) AS row_count,
       ${money_sum: realizado} AS realizado
FROM (SELECT 'user' AS lookup_kind, user_label AS text, realizado FROM sales WHERE user_id IS NULL
      UNION ALL SELECT 'channel', channel_label, realizado FROM sales WHERE channel_id IS NULL
      UNION ALL SELECT 'pipeline', pipeline_label, realizado FROM sales WHERE pipeline_id IS NULL)
GROUP BY ALL
