-- Replace retired channel and location ids in the stored dues and items; list the changes.
SELECT * FROM (
    SELECT 'stored_dues' AS table_name, dues_id AS row_key,
           u.channel_id AS old_channel_id, ${current_channel: u.channel_id} AS channel_id,
           u.displaylocation_id AS old_displaylocation_id,
           IF(u.displaylocation_id = 15661, 14265, u.displaylocation_id) AS displaylocation_id
    FROM stored_dues u
    UNION ALL
    SELECT 'stored_items', item_id, channel_id, ${current_channel: channel_id},
           displaylocation_id, displaylocation_id
    FROM stored_items
)
WHERE old_channel_id <> channel_id OR old_displaylocation_id <> displaylocation_id
