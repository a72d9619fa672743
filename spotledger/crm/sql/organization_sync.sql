-- The organization table after agencies, clients of deals and the feed are merged into it.
SELECT organization_id, arg_max(COLUMNS(* EXCLUDE (organization_id, layer)), layer)
FROM (SELECT *, 0 AS layer FROM stored_organizations
      UNION ALL BY NAME SELECT *, 1 AS layer FROM ${incoming_organizations})
GROUP BY organization_id
