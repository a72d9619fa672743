-- Which expected keys the raw records lack, and which unknown keys they bring.
WITH records AS (
    SELECT * FROM ${parsed_lines} WHERE record IS NOT NULL AND endpoint IN ('step_logs', 'activities')
), sightings AS (
    SELECT endpoint, field_name, false AS expected, json_type(record, '$."' || field_name || '"') AS kind
    FROM (SELECT *, unnest(list_distinct(json_keys(record))) AS field_name FROM records)
    UNION ALL
    SELECT 'step_logs', unnest(['id', 'dealId', 'pipelineId', 'pipelineStepId', 'companyId',
                                'userId', 'value', 'enterDate']), true, NULL
    UNION ALL
    SELECT 'activities', unnest(['id', 'dealId', 'userOwnerId', 'title', 'notes', 'startDate',
                                 'endDate', 'doneDate', 'isDone', 'isAllDay', 'organization',
                                 'person', 'company', 'type', 'checkin']), true, NULL
)
SELECT endpoint, field_name, bool_or(expected) AS expected,
       count(*) FILTER (kind <> 'NULL') AS filled, count(*) FILTER (kind = 'NULL') AS "nulls",
       (SELECT count(*) FROM records WHERE records.endpoint = s.endpoint) - count(kind) AS absent
FROM sightings s
GROUP BY endpoint, field_name
