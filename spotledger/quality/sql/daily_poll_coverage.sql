-- How many deal edits a daily 08:00 run would miss, and how many arrive late or twice.
SELECT edited_at::DATE AS edit_date, count(*) AS edits,
       count(*) FILTER (edited_at::TIME >= '07:15' AND edited_at::TIME < '08:00') AS caught,
       count(*) FILTER (edited_at::TIME < '07:15' OR edited_at::TIME >= '08:00') AS missed,
       count(*) FILTER (first_fetched > edited_at + INTERVAL 45 MINUTE) AS late,
       count(*) FILTER (deliveries > 1) AS redelivered
FROM (SELECT id, edited_at, min(fetched_at) AS first_fetched, count(*) AS deliveries
      FROM ${dated_feed: deal_feed} WHERE id IS NOT NULL AND edited_at IS NOT NULL GROUP BY ALL)
GROUP BY ALL
