-- Write the status of every deal and organization into their tables, and list the labels.
SELECT 'deal' AS entity, main_id AS id, deal_status AS status FROM ${deal_status}
UNION ALL
SELECT 'organization', organization_id, organization_status FROM ${organization_status}
