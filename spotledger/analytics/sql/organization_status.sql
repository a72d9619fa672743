-- Each organization as absent, prospect or active client, with the counts behind the label.
SELECT organization_id, count(main_id) AS deal_count, count(main_id) FILTER (iswon) AS won_deals,
       count(main_id) FILTER (iswon IS NULL) AS unknown_deals,
       CASE WHEN count(main_id) = 0 THEN 'Cliente Ausente'
            WHEN bool_and(iswon IS FALSE) THEN 'Prospect'
            ELSE 'Cliente Ativo' END AS organization_status
FROM stored_organizations LEFT JOIN stored_deals USING (organization_id)
GROUP BY organization_id
