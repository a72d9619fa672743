-- Each client's unpaid installments, grouped by how long they are overdue.
SELECT organization_id,
       CASE WHEN days IS NULL THEN 'undated' WHEN days > 90 THEN 'over_90' WHEN days > 60 THEN '61_90'
            WHEN days > 30 THEN '31_60' WHEN days > 0 THEN '1_30' ELSE 'not_due' END AS age_band,
       count(*) AS dues_count, count(DISTINCT main_id) AS deal_count,
       ${money_sum: u.netvalue} AS netvalue, min(duedate) AS oldest_duedate
FROM (SELECT *, DATE '2025-04-01' - duedate AS days FROM stored_dues) u
JOIN stored_deals USING (main_id)
WHERE iswon AND (paymentdate IS NULL OR paymentdate > DATE '2025-04-01')
GROUP BY ALL
