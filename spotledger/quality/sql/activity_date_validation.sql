-- Every activity time that a strict load cannot read; any finding fails the run's report.
SELECT * FROM (
    SELECT line_id, unnest(['startDate', 'endDate', 'doneDate', 'checkin.date']) AS field_name,
           unnest([${json_text: startDate}, ${json_text: endDate}, ${json_text: doneDate},
                   ${json_text: checkin.date}]) AS raw_text
    FROM ${parsed_lines} WHERE endpoint = 'activities'
)
WHERE raw_text IS NOT NULL AND ${utc_time: raw_text} IS NULL
