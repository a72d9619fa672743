-- How many step logs and activities reach their tables, and why the others do not.
WITH fields AS (
    SELECT endpoint, line_id, record, ${json_id: id} AS id, ${json_id: dealId} AS deal,
           ${json_double: value} AS value,
           [${json_text: startDate}, ${json_text: endDate}, ${json_text: doneDate},
            ${json_text: checkin.date}] AS times
    FROM ${parsed_lines}
    WHERE endpoint IN ('step_logs', 'activities') AND ${stripped: line} <> ''
), judged AS (
    SELECT endpoint, line_id, id, deal,
           CASE WHEN record IS NULL THEN 'malformed'
                WHEN id IS NULL THEN 'no_id'
                WHEN endpoint = 'step_logs' AND abs(value) > 2 ** 63 THEN 'out_of_range'
                WHEN endpoint = 'activities'
                     AND list_count(times) > list_count([${utc_time: text} FOR text IN times])
                THEN 'unreadable_time'
                WHEN endpoint = 'step_logs' AND deal IS NULL THEN 'no_deal'
                WHEN deal IS NOT NULL AND deal NOT IN ${known_deals} THEN 'unknown_deal'
           END AS rejection
    FROM fields
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY endpoint, id, rejection ORDER BY line_id) AS arrival
    FROM judged
)
SELECT endpoint, coalesce(rejection, IF(arrival = 1, 'accepted', 'repeated_id')) AS outcome,
       count(*) AS line_count, count(DISTINCT deal) AS deal_count
FROM ranked
GROUP BY ALL
