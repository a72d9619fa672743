-- The sales rows that each pull of the sheet deletes, and whether they come back.
WITH listed AS (SELECT pulled_at, sale_id FROM ${screened_sheet} WHERE reason IS NULL),
ahead AS (
    SELECT (SELECT min(pulled_at) FROM listed l WHERE l.pulled_at > s.pulled_at) AS pulled_at,
           sale_id,
           (SELECT min(pulled_at) FROM listed l
            WHERE l.pulled_at > s.pulled_at AND l.sale_id = s.sale_id) AS returned_at
    FROM listed s
)
SELECT * FROM ahead WHERE pulled_at IS DISTINCT FROM returned_at
