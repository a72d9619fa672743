-- The inserts, updates and deletes between successive copies of the sales sheet.
WITH cells AS (
    SELECT pulled_at, sale_id, nullif(meta, '') AS meta, nullif(realizado, '') AS realizado
    FROM sales_sheet WHERE sale_id NOT IN ('', '#REF!')
    QUALIFY row_number() OVER (PARTITION BY pulled_at, sale_id ORDER BY row_id) = 1
), carried AS (
    SELECT * REPLACE (
        (SELECT min(pulled_at) FROM cells later WHERE later.pulled_at > cells.pulled_at) AS pulled_at)
    FROM cells
)
SELECT pulled_at, sale_id,
       CASE WHEN was.sale_id IS NULL THEN 'insert' WHEN now.sale_id IS NULL THEN 'delete'
            ELSE 'update' END AS change_type,
       was.meta AS old_meta, now.meta AS new_meta,
       was.realizado AS old_realizado, now.realizado AS new_realizado
FROM (FROM carried WHERE pulled_at IS NOT NULL) was FULL JOIN cells now USING (pulled_at, sale_id)
WHERE was.sale_id IS NULL OR now.sale_id IS NULL
   OR was.meta IS DISTINCT FROM now.meta OR was.realizado IS DISTINCT FROM now.realizado
