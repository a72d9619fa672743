-- The step-log numbers that must be floored, nulled or rejected to fit 64-bit columns.
WITH cells AS (
    SELECT line_id, field_name, record ->> field_name AS text
    FROM (SELECT *, unnest(['id', 'dealId', 'pipelineId', 'pipelineStepId', 'companyId', 'value'])
                    AS field_name
          FROM ${parsed_lines} WHERE endpoint = 'step_logs')
), outcomes AS (
    SELECT *, CASE WHEN ${number_text: text} IS NULL THEN 'unreadable'
                   WHEN ${floored_id: text} IS NULL THEN 'out_of_range'
                   WHEN field_name <> 'value' AND TRY_CAST(text AS DECIMAL(38, 18)) % 1 <> 0
                   THEN 'floored' END AS outcome
    FROM cells WHERE text <> ''
)
SELECT line_id, field_name, outcome, IF(outcome = 'floored', ${floored_id: text}, NULL) AS coerced
FROM outcomes WHERE outcome IS NOT NULL
