-- How much billed value the repair keeps and removes in each month; changes no table.
SELECT ${month_of: duedate} AS due_month, outcome, count(*) AS dues_count,
       ${money_sum: netvalue} AS netvalue,
       count(*) FILTER (channel_source <> 'stored') AS channels_filled
FROM ${repair_outcomes}
GROUP BY ALL
