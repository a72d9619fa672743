-- One cell of every sheet row after its rules, applied one per recursion.
WITH RECURSIVE rules AS (
    SELECT *, row_number() OVER (ORDER BY rule_id) AS turn FROM relabel_rules WHERE target = '$1'
), cells AS (
    SELECT row_id, $1 AS text, NULL::BIGINT AS last_rule, 0::BIGINT AS fired, 0::BIGINT AS turn
    FROM sales_sheet
    UNION ALL
    SELECT row_id, IF(fires, coalesce(replacement, fonte_dados), text),
           IF(fires, rule_id, last_rule), fired + IF(fires, 1, 0), turn + 1
    FROM (SELECT cells.*, rule_id, replacement, fonte_dados,
                 contains(text, pattern)
                 AND (plataforma_pattern IS NULL OR contains(plataforma, plataforma_pattern))
                 AND (regiao_pattern IS NULL OR contains(regiao, regiao_pattern)) AS fires
          FROM cells JOIN sales_sheet USING (row_id) JOIN rules ON rules.turn = cells.turn + 1)
)
SELECT * FROM cells WHERE turn = (SELECT count(*) FROM rules)
