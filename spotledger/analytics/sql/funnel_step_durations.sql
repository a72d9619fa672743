-- The moves between funnel steps, and how long deals stay in a step before each.
SELECT pipelinestep_id AS from_step, to_step, count(*) AS moves,
       count(DISTINCT main_id) AS deal_count,
       count(*) / sum(count(*)) OVER (PARTITION BY pipelinestep_id) AS move_share,
       avg(date_diff('microsecond', enterdate, left_at)) / 3.6e9 AS mean_hours,
       max(date_diff('microsecond', enterdate, left_at)) / 3.6e9 AS max_hours
FROM ${step_moves}
GROUP BY pipelinestep_id, to_step
