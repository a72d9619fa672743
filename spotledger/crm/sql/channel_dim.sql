-- The table of channels from proposal items, with retired ones folded into their successors.
SELECT channel_id,
       CASE channel_id WHEN 934 THEN 'DIGITAL' WHEN 941 THEN 'REVISTA'
            ELSE nullif(${stripped: channel.name}, '') END AS channel_name,
       CASE channel_id WHEN 934 THEN 'RCD' ELSE nullif(channel.initials, '') END AS channel_initials
FROM (SELECT *, ${current_channel: channel.id} AS channel_id FROM ${delivered_items})
WHERE channel_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY channel_id ORDER BY source, edited_at DESC NULLS LAST, record_id, place) = 1
