-- How much of each deal's installments reaches the basket, and why the rest does not.
WITH billed AS (
    SELECT main_id, ${money_sum: netvalue} AS dues_netvalue
    FROM stored_dues WHERE main_id IS NOT NULL GROUP BY main_id
), proposed AS (SELECT main_id, ${money_sum: netvalue} AS total FROM stored_items GROUP BY main_id),
placed AS (
    SELECT main_id, ${money_sum: netvalue} AS amount FROM stored_items
    WHERE channel_id IS NOT NULL AND displaylocation_id IS NOT NULL GROUP BY main_id
)
SELECT main_id, dues_netvalue, coalesce(total, 0) AS items_netvalue,
       coalesce(amount, 0) AS placed_netvalue,
       CASE WHEN total IS NULL THEN 'no_items' WHEN amount IS NULL THEN 'unplaced'
            WHEN total = 0 THEN 'zero_total' WHEN amount = total THEN 'full'
            ELSE 'partial' END AS coverage,
       CASE WHEN amount IS NULL THEN 0
            WHEN total <> 0 THEN dues_netvalue::DOUBLE * amount::DOUBLE / total::DOUBLE END AS allocated
FROM billed LEFT JOIN proposed USING (main_id) LEFT JOIN placed USING (main_id)
