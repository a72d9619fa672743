-- Each history entry that has a time and a step, with the step and time of its deal's next.
SELECT *, lead(pipelinestep_id) OVER path AS to_step, lead(enterdate) OVER path AS left_at
FROM ${step_log_append}
WHERE enterdate IS NOT NULL AND pipelinestep_id IS NOT NULL
WINDOW path AS (PARTITION BY main_id ORDER BY enterdate, id)
