-- The teams table, which is written before the users.
SELECT equipe_id, nullif(first(name ORDER BY entry_id), '') AS name
FROM lookups
WHERE kind = 'team' AND equipe_id IS NOT NULL
GROUP BY equipe_id
