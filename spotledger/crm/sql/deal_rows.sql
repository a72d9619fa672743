-- Every delivery of a deal as a row of the deals table.
SELECT record_id, id AS main_id, pipeline.id AS pipeline_id,
       CASE WHEN islost THEN 61124 ELSE pipelinestep.id END AS pipelinestep_id,
       registeredbyuser.id AS creatoruser_id, responsibleuser.id AS responsible_id,
       organization.id AS organization_id, products[1].id AS product_id,
       dealtype.id AS dealtype_id, agencies[1].id AS agencies_id,
       nullif(description, '') AS description,
       netvalue, negotiatedvalue, agencycommissionpercentage, activitiesquantity,
       islost, isdeleted, ispending, isadvancedproduct, hasproductswithquotas,
       CASE WHEN pipeline.id = 1233 AND pipelinestep.id = 6865 THEN true ELSE iswon END AS iswon,
       CASE WHEN islost THEN 7 ELSE sequenceorder END AS sequenceorder,
       productsquantity AS productquantity,
       ${utc_time: f.registerdate} AS registerdate,
       ${utc_time: f.startdate} AS startdate,
       ${utc_time: f.enddate} AS enddate,
       ${utc_time: f.windate} AS windate,
       ${utc_time: f.losedate} AS losedate,
       ${utc_time: f.shelvedate} AS shelvedate,
       ${utc_time: f.approvaldate} AS approvaldate,
       ${utc_time: f.conclusiondate} AS conclusiondate,
       ${utc_time: f.conversiondate} AS conversiondate,
       ${utc_time: f.forecastsalesdate} AS forecastsalesdate,
       ${utc_time: f.lastupdatedate} AS lastupdatedate,
       CAST(${utc_time: f.registerdate} AS DATE) AS criacao_data
FROM deal_feed f
WHERE id IS NOT NULL
