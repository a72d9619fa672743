-- How many rows of each source a full sync accepts, and why it skips the others.
WITH ids AS (
    SELECT 'deals' AS source, id FROM deal_feed
    UNION ALL SELECT 'dues', unnest(dues).id FROM deal_feed
    UNION ALL SELECT 'agencies', unnest(agencies).id FROM deal_feed
    UNION ALL SELECT 'clients', organization.id FROM deal_feed WHERE organization IS NOT NULL
    UNION ALL SELECT 'proposals', id FROM proposal_feed
    UNION ALL SELECT 'items', unnest(items).id FROM proposal_feed
    UNION ALL SELECT 'items', unnest(itemsdigital).id FROM proposal_feed
    UNION ALL SELECT 'organizations', id FROM organization_feed
    UNION ALL SELECT 'users', ${floored_id: user_id} FROM user_sheet
), outcomes AS (
    SELECT source,
           CASE WHEN id IS NULL THEN 'no_id'
                WHEN source = 'users' AND id IN (SELECT user_id FROM lookups WHERE kind = 'user')
                THEN 'already_stored'
                WHEN row_number() OVER (PARTITION BY source, id) > 1 THEN 'repeated_id'
                ELSE 'accepted' END AS outcome,
           1 AS row_count
    FROM ids
    UNION ALL
    SELECT 'sales',
           IF(reason IN ('region', 'executive', 'place'), 'excluded', coalesce(reason, 'accepted')), 1
    FROM ${screened_sheet}
    UNION ALL
    SELECT endpoint,
           CASE WHEN outcome IN ('out_of_range', 'unreadable_time') THEN 'invalid'
                WHEN outcome = 'no_deal' THEN 'unknown_deal' ELSE outcome END,
           line_count
    FROM ${api_line_outcomes}
    UNION ALL
    SELECT endpoint, 'blank', blank
    FROM ${ndjson_line_audit}
    WHERE endpoint IN ('step_logs', 'activities') AND blank > 0
)
SELECT source, outcome, CAST(sum(row_count) AS BIGINT) AS row_count FROM outcomes GROUP BY ALL
