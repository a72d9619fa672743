-- The deal, proposal and organization records that one 45-minute poll covers.
WITH records AS (
    SELECT 'deal_feed' AS feed, record_id, id, fetched_at, lastupdatedate FROM deal_feed
    UNION ALL SELECT 'proposal_feed', record_id, id, fetched_at, lastupdatedate FROM proposal_feed
    UNION ALL
    SELECT 'organization_feed', record_id, id, fetched_at, lastupdatedate FROM organization_feed
)
SELECT feed, record_id, id AS entity_id, edited_at AS lastupdatedate
FROM ${dated_feed: records}
QUALIFY edited_at >= max(fetched_at) OVER () - INTERVAL 45 MINUTE
    AND edited_at < max(fetched_at) OVER ()
