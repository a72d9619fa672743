-- A recovery drill: sync organizations in several runs, one of which stops uncommitted.
SELECT organization_id, arg_max(COLUMNS('name|cpf|cnpj'), [record_id IS NOT NULL, record_id]),
       count(record_id) AS deliveries, max(record_id) AS last_record_id
FROM (SELECT organization_id, name, corporatename, cpf, cnpj, NULL AS record_id
      FROM stored_organizations
      UNION ALL
      SELECT id, nullif(name, ''), nullif(corporatename, ''), nullif(cpf, ''), nullif(cnpj, ''),
             record_id
      FROM organization_feed WHERE id IS NOT NULL)
GROUP BY organization_id
