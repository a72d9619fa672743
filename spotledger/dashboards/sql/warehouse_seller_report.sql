-- Each seller's month, from the tables that a full sync leaves.
WITH synced_deals AS ${deal_sync}, moves AS (
    SELECT responsible_id AS user_id, ${month_of: enterdate} AS report_month,
           count(*) AS step_entries, count(DISTINCT main_id) AS deals_moved
    FROM ${step_log_append} LEFT JOIN synced_deals USING (main_id)
    GROUP BY ALL
), effort AS (
    SELECT user_id, ${month_of: startdate} AS report_month,
           count(*) AS activity_count, count(*) FILTER (isdone) AS done_count
    FROM ${activity_sync}
    GROUP BY ALL
), wins AS (
    SELECT responsible_id AS user_id, ${month_of: windate} AS report_month, count(*) AS won_deals
    FROM synced_deals
    WHERE iswon
    GROUP BY ALL
), targets AS (
    SELECT user_id, try_strptime(mes_ano, '%m/%Y')::DATE AS report_month, meta, realizado
    FROM ${sales_mirror_sync}
    WHERE regexp_full_match(mes_ano, '\d\d/\d{4}')
), earnings AS (
    SELECT user_id, ${month_of: duedate} AS report_month, basket_value
    FROM ${feed_to_basket_run}
    WHERE isfinite(basket_value) AND main_id IN (SELECT main_id FROM synced_deals WHERE iswon)
)
SELECT user_id, report_month, equipe_id,
       coalesce(max(step_entries), 0) AS step_entries, coalesce(max(deals_moved), 0) AS deals_moved,
       coalesce(max(activity_count), 0) AS activity_count, coalesce(max(done_count), 0) AS done_count,
       coalesce(max(won_deals), 0) AS won_deals,
       ${money_sum: meta} AS meta, ${money_sum: realizado} AS realizado,
       coalesce(sum(basket_value), 0) AS revenue
FROM (FROM moves UNION ALL BY NAME FROM effort UNION ALL BY NAME FROM wins
      UNION ALL BY NAME FROM targets UNION ALL BY NAME FROM earnings)
LEFT JOIN ${user_sync} USING (user_id)
WHERE report_month IS NOT NULL
GROUP BY ALL
