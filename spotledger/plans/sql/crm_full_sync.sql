-- Load all feeds and sheets, repair the dues, rebuild the basket, and report table sizes.
WITH opening AS (
    SELECT 'deals' AS table_name, main_id AS id FROM stored_deals
    UNION SELECT 'dues', dues_id FROM stored_dues
    UNION SELECT 'proposal_items', item_id FROM stored_items
    UNION SELECT 'organization', organization_id FROM stored_organizations
    UNION SELECT 'users', user_id FROM lookups WHERE kind = 'user'
    UNION SELECT 'channels', channel_id FROM lookups WHERE kind = 'channel'
    UNION SELECT 'pipeline', pipeline_id FROM lookups WHERE kind = 'pipeline'
    UNION SELECT 'products', product_id FROM lookups WHERE kind = 'product'
    UNION SELECT 'displaylocations', displaylocation_id FROM lookups WHERE kind = 'displaylocation'
), catalogs AS (
    SELECT * FROM opening WHERE table_name IN ('channels', 'pipeline', 'products', 'displaylocations')
    UNION SELECT dimension, id FROM ${deal_dimensions}
    UNION SELECT dimension, id FROM ${media_dimensions}
    UNION SELECT 'channels', channel_id FROM ${channel_dim}
    UNION SELECT 'teams', equipe_id FROM lookups WHERE kind = 'team'
    UNION SELECT unnest(['channels', 'company', 'dealtype', 'displaylocations', 'formats', 'person',
                         'pipeline', 'products', 'programs', 'teams']), NULL
), closing AS (
    SELECT table_name, count(id) AS rows_after FROM catalogs GROUP BY table_name
    UNION ALL SELECT 'deals', count(*) FROM ${deal_sync}
    UNION ALL SELECT 'organization', count(*) FROM ${organization_sync}
    UNION ALL SELECT 'proposals', count(*) FROM ${proposal_sync}
    UNION ALL SELECT 'proposal_items', count(*) FROM ${proposal_item_sync}
    UNION ALL SELECT 'activities', count(*) FROM ${activity_sync}
    UNION ALL SELECT 'activity_type', count(*) FROM ${activity_type_dim}
    UNION ALL SELECT 'historico', count(*) FROM ${step_log_append}
    UNION ALL SELECT 'sales', count(*) FROM ${sales_mirror_sync}
    UNION ALL SELECT 'users', count(*) FROM ${user_sync}
    UNION ALL SELECT 'pipelinestep', count(*) FROM ${funnel_step_dim}
    UNION ALL SELECT 'segments', count(*) FROM ${segment_dim}
    UNION ALL SELECT 'portfolio', count(*) FROM ${portfolio_dim}
    UNION ALL SELECT 'dues', count(*) FROM ${synced_and_repaired_dues}
    UNION ALL SELECT 'basket', count(*) FROM ${feed_to_basket_run}
)
SELECT table_name,
       (SELECT count(id) FROM opening WHERE opening.table_name = closing.table_name) AS rows_before,
       rows_after
FROM closing
