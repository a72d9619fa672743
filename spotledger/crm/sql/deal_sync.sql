-- The deals table after the feed is merged into it, without erasing any known value.
-- Each column takes the incoming value if there is one, else the stored one.
SELECT main_id, arg_max(COLUMNS(* EXCLUDE (main_id, layer)), layer)
FROM (SELECT *, 0 AS layer FROM stored_deals
      UNION ALL BY NAME SELECT *, 1 AS layer FROM ${incoming_deals})
GROUP BY main_id
