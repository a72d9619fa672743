-- Installments with their location's name as an inner, left, right and outer join.
WITH locations AS (SELECT * FROM lookups WHERE kind = 'displaylocation'),
repeated AS (SELECT 1 FROM locations GROUP BY displaylocation_id HAVING count(*) > 1),
paired AS (
    SELECT dues_id, entry_id IS NOT NULL AS has_right,
           coalesce(u.displaylocation_id, l.displaylocation_id) AS displaylocation_id, name
    FROM stored_dues u
    FULL JOIN locations l ON u.displaylocation_id IS NOT DISTINCT FROM l.displaylocation_id
    WHERE NOT EXISTS (FROM repeated)
    UNION ALL
    SELECT dues_id, true, displaylocation_id, NULL FROM stored_dues WHERE EXISTS (FROM repeated)
)
SELECT unnest(CASE WHEN dues_id IS NULL THEN ['right', 'outer']
                   WHEN NOT has_right THEN ['left', 'outer']
                   ELSE ['inner', 'left', 'right', 'outer'] END) AS join_mode,
       dues_id, displaylocation_id, name AS location_name
FROM paired
