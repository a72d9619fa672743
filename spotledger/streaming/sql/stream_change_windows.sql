-- The deal feed in 45-minute windows of edit time: deliveries, edits, deals, last arrival.
SELECT time_bucket(INTERVAL 45 MINUTE, edited_at, TIMESTAMP '1970-01-01') AS window_start,
       count(*) AS deliveries, count(DISTINCT (id, edited_at)) AS edits,
       count(DISTINCT id) AS deal_count, max(fetched_at) AS last_fetched_at,
       max(epoch_us(fetched_at) - epoch_us(edited_at)) / 1e6 AS max_delay_seconds
FROM ${dated_feed: deal_feed}
WHERE id IS NOT NULL AND edited_at IS NOT NULL
GROUP BY ALL
