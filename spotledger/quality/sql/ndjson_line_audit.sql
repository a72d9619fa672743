-- Usable, blank and malformed lines per endpoint and day; quarantines the malformed.
SELECT endpoint, fetched_at::DATE AS fetch_date, count(*) AS line_count, count(record) AS records,
       count(*) FILTER (${stripped: line} = '') AS blank,
       count(*) FILTER (record IS NULL AND ${stripped: line} <> '') AS malformed
FROM ${parsed_lines}
GROUP BY ALL
