-- Each raw line once, with its record if it is a JSON object.
SELECT *, CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{') THEN line::JSON END AS record
FROM (SELECT DISTINCT * FROM api_lines)
