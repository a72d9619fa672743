-- The sales rows of every pull, with the labels that were looked up.
WITH entries AS (
    SELECT kind,
           CASE kind WHEN 'user' THEN upper(name || ' ' || lastname)
                WHEN 'channel' THEN ${stripped: name} ELSE name END AS label,
           CASE kind WHEN 'user' THEN user_id WHEN 'channel' THEN channel_id ELSE pipeline_id END AS id
    FROM lookups
), trusted AS (
    SELECT * FROM entries
    WHERE kind NOT IN (SELECT kind FROM entries GROUP BY kind, label HAVING count(*) > 1)
), labeled AS (
    SELECT s.*, ${stripped: seller} AS user_label, ${stripped: text} AS channel_label
    FROM ${screened_sheet} s JOIN ${relabeled: plataforma} USING (row_id)
    WHERE reason IS NULL
), with_seller AS (
    SELECT labeled.*, id AS user_id,
           CASE WHEN id = 24436 OR regexp_matches(praca, 'INSTITUC[^\n]') THEN 'INSTITUCIONAL'
                ELSE praca END AS pipeline_label
    FROM labeled LEFT JOIN trusted ON kind = 'user' AND label IS NOT DISTINCT FROM user_label
)
SELECT sale_id, nullif(regiao, '') AS regiao, nullif(area_negocio, '') AS area_negocio,
       nullif(produto, '') AS produto,
       ${sheet_amount: s.meta} AS meta, ${sheet_amount: s.realizado} AS realizado,
       nullif(porcentagem, '') AS porcentagem, nullif(mes_ano, '') AS mes_ano,
       nullif(origem, '') AS origem, nullif(negocio, '') AS negocio,
       nullif(fonte_dados, '') AS fonte_dados, user_id, c.id AS channel_id, p.id AS pipeline_id,
       pulled_at, user_label, channel_label, pipeline_label
FROM with_seller s
LEFT JOIN trusted c ON c.kind = 'channel' AND c.label IS NOT DISTINCT FROM channel_label
LEFT JOIN trusted p ON p.kind = 'pipeline' AND p.label IS NOT DISTINCT FROM pipeline_label
