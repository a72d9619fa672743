-- Each deal as an insert, an update, unchanged or stored only, with the columns that differ.
WITH incoming AS ${incoming_deals},
sides AS (
    SELECT *, 'old' AS side FROM stored_deals UNION ALL BY NAME SELECT *, 'new' AS side FROM incoming
), cells AS (
    UNPIVOT (SELECT main_id, side,
                    coalesce(COLUMNS(* EXCLUDE (main_id, side, criacao_data))::TEXT, '') FROM sides)
    ON COLUMNS(* EXCLUDE (main_id, side)) INTO NAME column_name VALUE text
), changes AS (
    SELECT main_id, count(*) AS changed, string_agg(column_name, ',' ORDER BY column_name) AS names
    FROM (SELECT main_id, column_name FROM cells GROUP BY ALL HAVING count(DISTINCT text) > 1)
    GROUP BY main_id
)
SELECT main_id,
       CASE WHEN present = ['new'] THEN 'insert' WHEN present = ['old'] THEN 'stored_only'
            WHEN changed > 0 THEN 'update' ELSE 'unchanged' END AS change_type,
       coalesce(changed, 0) AS changed_count, names AS changed_columns
FROM (SELECT main_id, list(side) AS present FROM sides GROUP BY main_id)
LEFT JOIN changes USING (main_id)
