-- The null and repeated keys of every delivered entity, before it is merged.
WITH keys AS (
    SELECT 'deals' AS entity, id FROM deal_feed
    UNION ALL SELECT 'proposals', id FROM proposal_feed
    UNION ALL SELECT 'organizations', id FROM organization_feed
    UNION ALL SELECT 'dues', unnest(dues).id FROM deal_feed
    UNION ALL SELECT 'proposal_items', unnest(items).id FROM proposal_feed
    UNION ALL SELECT 'proposal_items', unnest(itemsdigital).id FROM proposal_feed
)
SELECT entity, count(repeats) AS row_count, count(repeats) - count(id) AS null_keys,
       count(DISTINCT id) AS distinct_keys, count(DISTINCT id) FILTER (repeats > 1) AS repeated_keys,
       coalesce(max(repeats) FILTER (id IS NOT NULL), 0) AS max_repeats,
       coalesce(max(repeats), 0) < 2 AS is_unique
FROM (SELECT unnest(['deals', 'proposals', 'organizations', 'dues', 'proposal_items']) AS entity)
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY entity, id) AS repeats FROM keys) USING (entity)
GROUP BY entity
