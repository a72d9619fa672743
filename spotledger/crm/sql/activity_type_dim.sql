-- The table of activity types, as named in the raw activity lines.
SELECT type_id, arg_max(description, line_id) AS description
FROM (SELECT line_id, ${json_id: type.id} AS type_id, ${json_text: type.description} AS description
      FROM ${parsed_lines} WHERE endpoint = 'activities')
WHERE type_id IS NOT NULL
GROUP BY type_id
