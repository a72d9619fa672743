-- Allocated revenue by month, channel and location, with subtotals, for the dashboard.
WITH pieces AS (
    SELECT main_id, ${month_of: duedate} AS due_month, s.channel_id, s.displaylocation_id,
           netvalue::DOUBLE * share AS piece
    FROM stored_dues JOIN ${channel_share} s USING (main_id)
    WHERE duedate IS NOT NULL AND netvalue IS NOT NULL AND total_netvalue <> 0
)
SELECT CASE grouping(due_month, channel_id, displaylocation_id)
            WHEN 0 THEN 'location' WHEN 1 THEN 'channel' WHEN 3 THEN 'month' ELSE 'total' END AS grain,
       due_month, channel_id, displaylocation_id,
       sum(piece) AS revenue, count(DISTINCT main_id) AS deal_count
FROM pieces
GROUP BY ROLLUP (due_month, channel_id, displaylocation_id)
HAVING count(*) > 0
