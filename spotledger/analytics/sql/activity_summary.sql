-- Each seller's monthly calls and visits: planned, done, checked in, and on won deals.
SELECT user_id, ${month_of: a.startdate} AS activity_month, count(*) AS activity_count,
       count(*) FILTER (isdone) AS done_count, count(checkin_date) AS checkin_count,
       count(DISTINCT a.organization_id) AS client_count, count(DISTINCT main_id) AS deal_count,
       count(DISTINCT main_id) FILTER (iswon) AS won_deals
FROM ${activity_sync} a LEFT JOIN stored_deals USING (main_id)
GROUP BY ALL
