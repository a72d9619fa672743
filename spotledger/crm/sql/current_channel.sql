-- A channel id, or its successor if it is retired.
CASE WHEN $1 IN (484, 1154) THEN 941 WHEN $1 IN (944, 955) THEN 934 ELSE $1 END
