-- The dues table after the installments nested in delivered deals are merged into it.
SELECT dues_id, arg_max(COLUMNS(* EXCLUDE (dues_id, layer)), layer)
FROM (SELECT *, 0 AS layer FROM stored_dues
      UNION ALL BY NAME SELECT *, 1 AS layer FROM ${incoming_dues})
GROUP BY dues_id
