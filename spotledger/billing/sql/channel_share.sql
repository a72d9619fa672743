-- Each channel and location's share of its deal's proposed net value.
WITH totals AS (SELECT main_id, ${money_sum: netvalue} AS total FROM stored_items GROUP BY main_id),
placed AS (
    SELECT main_id, channel_id, displaylocation_id, ${money_sum: netvalue} AS amount
    FROM stored_items WHERE channel_id IS NOT NULL AND displaylocation_id IS NOT NULL GROUP BY ALL
)
SELECT main_id, channel_id, displaylocation_id, amount AS channel_netvalue, total AS total_netvalue,
       CASE WHEN total <> 0 THEN amount::DOUBLE / total::DOUBLE
            WHEN amount > 0 THEN 'infinity'::DOUBLE
            WHEN amount < 0 THEN '-infinity'::DOUBLE END AS share
FROM placed JOIN totals USING (main_id)
