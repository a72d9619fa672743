-- One delivery per organization: agencies first, then clients of deals, then the feed.
WITH candidates AS (
    SELECT 0 AS source, edited_at, record_id, place, agency.*
    FROM (SELECT *, unnest(agencies) AS agency, generate_subscripts(agencies, 1) AS place
          FROM ${dated_feed: deal_feed})
    UNION ALL BY NAME
    SELECT 1 AS source, edited_at, record_id, organization.* FROM ${dated_feed: deal_feed}
    UNION ALL BY NAME
    SELECT 2 AS source, * FROM ${dated_feed: organization_feed}
)
SELECT id AS organization_id, nullif(name, '') AS name, nullif(corporatename, '') AS corporatename,
       nullif(cpf, '') AS cpf, nullif(cnpj, '') AS cnpj, coalesce(isagency, false) AS isagency,
       nullif(stateregistration, '') AS stateregistration,
       nullif(municipalregistration, '') AS municipalregistration,
       ${utc_time: c.registerdate} AS registerdate, company.id AS company_id,
       CASE WHEN source > 0 THEN segments[1].id END AS segment_id,
       CASE WHEN source > 0 THEN customerportfolios[1].id END AS portfolio_id
FROM candidates c
WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY source, edited_at DESC NULLS LAST, record_id, place) = 1
