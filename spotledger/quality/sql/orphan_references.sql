-- For each foreign key of the stored tables, the rows that point at something missing.
WITH links (child_table, child_column, used, valid) AS (VALUES
    ('stored_dues', 'main_id', ARRAY(SELECT main_id FROM stored_dues),
     ARRAY(SELECT main_id FROM stored_deals)),
    ('stored_items', 'main_id', ARRAY(SELECT main_id FROM stored_items),
     ARRAY(SELECT main_id FROM stored_deals)),
    ('stored_deals', 'organization_id', ARRAY(SELECT organization_id FROM stored_deals),
     ARRAY(SELECT organization_id FROM stored_organizations)),
    ('stored_deals', 'agencies_id', ARRAY(SELECT agencies_id FROM stored_deals),
     ARRAY(SELECT organization_id FROM stored_organizations)),
    ('stored_items', 'product_id', ARRAY(SELECT product_id FROM stored_items),
     ARRAY(SELECT product_id FROM lookups WHERE kind = 'product')),
    ('stored_items', 'channel_id', ARRAY(SELECT channel_id FROM stored_items),
     ARRAY(SELECT channel_id FROM lookups WHERE kind = 'channel')),
    ('stored_dues', 'channel_id', ARRAY(SELECT channel_id FROM stored_dues),
     ARRAY(SELECT channel_id FROM lookups WHERE kind = 'channel')),
    ('stored_dues', 'displaylocation_id', ARRAY(SELECT displaylocation_id FROM stored_dues),
     ARRAY(SELECT displaylocation_id FROM lookups WHERE kind = 'displaylocation')),
    ('stored_dues', 'user_id', ARRAY(SELECT user_id FROM stored_dues),
     ARRAY(SELECT user_id FROM lookups WHERE kind = 'user'))
), orphans AS (
    FROM (SELECT child_table, child_column, unnest(used) AS value FROM links)
    ANTI JOIN (SELECT child_table, child_column, unnest(valid) AS value FROM links)
    USING (child_table, child_column, value)
), sizes AS (
    SELECT child_table, child_column, len(used) AS child_rows,
           len(used) - list_count(used) AS null_refs
    FROM links
)
SELECT sizes.*, count(value) AS orphan_rows, count(DISTINCT value) AS orphan_keys
FROM sizes LEFT JOIN orphans USING (child_table, child_column)
GROUP BY ALL
