-- The deals table after the feed has streamed into it, each column from its newest edit.
SELECT main_id, arg_max(COLUMNS(* EXCLUDE (main_id, layer)), layer)
FROM (SELECT *, 0 AS layer FROM stored_deals
      UNION ALL BY NAME
      SELECT * EXCLUDE (record_id),
             row_number() OVER (ORDER BY lastupdatedate NULLS FIRST, record_id DESC) AS layer
      FROM ${deal_rows})
GROUP BY main_id
