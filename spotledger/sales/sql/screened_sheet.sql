-- Every sheet row with its relabeled seller, and the reason if it does not reach the sales table.
SELECT * EXCLUDE (fault),
       CASE WHEN fault IS NOT NULL THEN fault
            WHEN row_number() OVER (PARTITION BY pulled_at, sale_id, fault ORDER BY row_id) > 1
            THEN 'repeated_id' END AS reason
FROM (SELECT s.*, text AS seller,
             CASE WHEN regiao = 'ESP. CEDIDO' THEN 'region'
                  WHEN text IN ('PERFORMANCE', 'AJUSTE DE META', 'PREFEITURA INTERIOR') THEN 'executive'
                  WHEN praca = 'PROGRAMÁTICA' THEN 'place'
                  WHEN sale_id IS NULL OR sale_id IN ('', '#REF!') THEN 'no_id' END AS fault
      FROM sales_sheet s JOIN ${relabeled: executivo} USING (row_id))
