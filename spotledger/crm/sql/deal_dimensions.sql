-- The funnel, company, deal type, contact person and product tables, stacked.
SELECT dimension, id, nullif(name, '') AS name, nullif(tax_id, '') AS tax_id, isactive, isdeleted
FROM (
    SELECT 'pipeline' AS dimension, *, title AS name FROM ${newest_in_deals: [pipeline]}
    UNION ALL BY NAME
    SELECT 'company' AS dimension, *, cnpjcpf AS tax_id FROM ${newest_in_deals: [company]}
    UNION ALL BY NAME
    SELECT 'dealtype' AS dimension, *, description AS name FROM ${newest_in_deals: [dealtype]}
    UNION ALL BY NAME
    SELECT 'person' AS dimension, *, cpf AS tax_id FROM ${newest_in_deals: [person]}
    UNION ALL BY NAME
    SELECT 'products' AS dimension, * FROM ${newest_in_deals: products}
)
