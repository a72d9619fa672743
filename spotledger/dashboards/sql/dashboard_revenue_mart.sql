-- After a full sync, every basket row with its deal, client, labels, team, channel and place.
WITH current_deals AS ${deal_sync}, current_clients AS ${organization_sync}, labels AS (
    WITH stored_deals AS (FROM current_deals), stored_organizations AS (FROM current_clients)
    FROM ${client_status_refresh}
), offered_names AS (
    SELECT 'pipeline' AS kind, id, name, 0 AS rank FROM ${deal_dimensions} WHERE dimension = 'pipeline'
    UNION ALL SELECT 'channel', channel_id, channel_name, 0 FROM ${channel_dim}
    UNION ALL
    SELECT 'displaylocation', id, name, 0 FROM ${media_dimensions} WHERE dimension = 'displaylocations'
    UNION ALL
    SELECT kind,
           CASE kind WHEN 'pipeline' THEN pipeline_id WHEN 'channel' THEN channel_id
                     WHEN 'displaylocation' THEN displaylocation_id WHEN 'team' THEN equipe_id END,
           nullif(first(name ORDER BY entry_id), ''), 1
    FROM lookups
    GROUP BY 1, 2
), names AS (SELECT kind, id, arg_min(name, rank) AS name FROM offered_names GROUP BY ALL)
SELECT dues_id, b.channel_id, b.displaylocation_id, main_id, user_id, duedate,
       ${month_of: duedate} AS due_month, basket_value, iswon, organization_id,
       (SELECT status FROM labels WHERE entity = 'deal' AND id = main_id) AS deal_status,
       nullif(c.name, '') AS client_name,
       (SELECT status FROM labels WHERE entity = 'organization' AND id = organization_id)
           AS organization_status,
       s.description AS segment_name,
       (SELECT n.name FROM names n WHERE kind = 'pipeline' AND id = pipeline_id) AS pipeline_name,
       (SELECT n.name FROM names n WHERE kind = 'team' AND id = equipe_id) AS team_name,
       (SELECT n.name FROM names n WHERE kind = 'channel' AND id = b.channel_id) AS channel_name,
       (SELECT n.name FROM names n WHERE kind = 'displaylocation' AND id = b.displaylocation_id)
           AS location_name
FROM ${feed_to_basket_run} b
LEFT JOIN current_deals USING (main_id)
LEFT JOIN current_clients c USING (organization_id)
LEFT JOIN ${segment_dim} s USING (segment_id)
LEFT JOIN ${user_sync} USING (user_id)
