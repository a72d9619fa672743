-- The table of the sellers' client portfolios, as listed in delivered organizations.
SELECT id AS portfolio_id, user_id, IF(companyid = 12, 782, companyid) AS company_id,
       nullif(description, '') AS description, isactive,
       ${utc_time: p.startdate} AS startdate, ${utc_time: p.enddate} AS enddate,
       ${utc_time: p.lastupdatedate} AS lastupdatedate,
       CAST(${utc_time: p.lastupdatedate} AS DATE) AS atualizacao_data
FROM ${newest_in_organizations: customerportfolios} p
