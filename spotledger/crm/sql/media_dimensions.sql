-- The display location, format and program tables, stacked.
WITH delivered AS ${delivered_items},
candidates AS (
    SELECT 'displaylocations' AS dimension, source, edited_at, record_id, place, displaylocation.*
    FROM delivered
    UNION ALL SELECT 'formats', source, edited_at, record_id, place, "format".* FROM delivered
    UNION ALL SELECT 'programs', source, edited_at, record_id, place, "program".* FROM delivered
    UNION ALL SELECT 'displaylocations', 1, NULL, entry_id, 0, displaylocation_id, name, initials
    FROM lookups WHERE kind = 'geotarget'
)
SELECT dimension, id, nullif(name, '') AS name, nullif(initials, '') AS initials
FROM candidates
WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY dimension, id ORDER BY source, edited_at DESC NULLS LAST, record_id, place) = 1
