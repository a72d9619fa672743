-- Organizations grouped by a shared tax id, e-mail address or phone, also through others.
WITH RECURSIVE holdings AS (
    SELECT DISTINCT id, kind, lower(${stripped: entry}) AS value
    FROM (SELECT id, 'cnpj' AS kind, cnpj AS entry FROM organization_feed
          UNION ALL SELECT id, 'cpf', cpf FROM organization_feed
          UNION ALL SELECT id, 'email', unnest(emails) FROM organization_feed
          UNION ALL SELECT id, 'phone', unnest(phonenumbers) FROM organization_feed)
    WHERE id IS NOT NULL AND value <> ''
), telling AS (SELECT * FROM holdings QUALIFY count(*) OVER (PARTITION BY kind, value) <= 20),
links AS (SELECT a.id, b.id AS peer FROM telling a JOIN telling b USING (kind, value)),
reachable AS (
    SELECT id AS organization_id, id AS peer FROM organization_feed WHERE id IS NOT NULL
    UNION
    SELECT organization_id, links.peer FROM reachable JOIN links ON links.id = reachable.peer
)
SELECT organization_id, min(peer) AS group_id, count(DISTINCT peer) AS group_size
FROM reachable GROUP BY organization_id
