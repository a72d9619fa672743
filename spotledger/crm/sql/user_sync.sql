-- The users table after the hand-kept sheet and the users named in deals are merged into it.
WITH stored AS (
    SELECT user_id, cpf, name, login, lastname, equipe_id
    FROM lookups WHERE kind = 'user' AND user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY entry_id) = 1
), named AS (
    SELECT * FROM (SELECT 0 AS source, * FROM ${newest_in_deals: [registeredbyuser]}
                   UNION ALL SELECT 1, * FROM ${newest_in_deals: [responsibleuser]})
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY source) = 1
), executives AS (SELECT * FROM lookups WHERE kind = 'executive'),
repeated AS (SELECT login FROM executives GROUP BY login HAVING count(*) > 1),
kept AS (
    SELECT named.*, equipe_id
    FROM named JOIN executives ON named.login IS NOT DISTINCT FROM executives.login
    WHERE NOT EXISTS (FROM repeated)
    UNION ALL
    SELECT *, NULL FROM named WHERE EXISTS (FROM repeated)
)
SELECT user_id, arg_max(COLUMNS(* EXCLUDE (user_id, layer)), layer)
FROM (SELECT *, 0 AS layer FROM stored
      UNION ALL SELECT *, 0 FROM ${sheet_user_insert}
      UNION ALL SELECT id, nullif(cpf, ''), nullif(name, ''), nullif(login, ''),
                       nullif(lastname, ''), equipe_id, 1 FROM kept)
GROUP BY user_id
