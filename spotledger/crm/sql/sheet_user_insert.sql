-- The users that the hand-kept sheet adds to the users table.
SELECT id AS user_id, nullif(cpf, '') AS cpf, nullif(name, '') AS name, nullif(login, '') AS login,
       nullif(lastname, '') AS lastname, ${floored_id: s.equipe_id} AS equipe_id
FROM (SELECT *, ${floored_id: user_id} AS id FROM user_sheet) s
WHERE id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM lookups l WHERE kind = 'user' AND l.user_id = id)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY row_id) = 1
