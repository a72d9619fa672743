-- The median and the tail of payment delays per channel and year.
SELECT channel_id, due_year, len(delays) AS dues_count,
       delays[(len(delays) * 50 + 99) // 100] AS p50_days,
       delays[(len(delays) * 90 + 99) // 100] AS p90_days,
       delays[(len(delays) * 99 + 99) // 100] AS p99_days
FROM (SELECT channel_id, year(duedate)::INT AS due_year, list_sort(list(paymentdate - duedate)) AS delays
      FROM stored_dues WHERE duedate IS NOT NULL AND paymentdate IS NOT NULL GROUP BY ALL)
