-- The items table after the classic and digital items of the feed are merged into it.
SELECT item_id, arg_max(COLUMNS(* EXCLUDE (item_id, layer)), layer)
FROM (SELECT *, 0 AS layer FROM stored_items
      UNION ALL BY NAME SELECT *, 1 AS layer FROM ${incoming_items})
GROUP BY item_id
