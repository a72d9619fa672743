-- The funnel history after the raw step logs of known deals are appended to it.
WITH entries AS (
    SELECT line_id, ${json_id: id} AS id, ${json_id: dealId} AS main_id,
           ${json_id: pipelineId} AS pipeline_id, ${json_id: pipelineStepId} AS pipelinestep_id,
           ${json_id: companyId} AS company_id, ${json_double: value} AS value,
           ${json_text: enterDate} AS entered
    FROM ${parsed_lines} WHERE endpoint = 'step_logs'
)
SELECT * EXCLUDE (line_id, entered), ${utc_time: entered} AS enterdate
FROM entries
WHERE id IS NOT NULL AND coalesce(abs(value), 0) <= 2 ** 63 AND main_id IN ${known_deals}
QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_id) = 1
