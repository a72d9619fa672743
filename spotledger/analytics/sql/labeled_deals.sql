-- Each deal's history counts and status; the argument says whether repeats must be earlier.
WITH counted AS (
    SELECT d.main_id,
        count(*) FILTER (o.criacao_data >= d.criacao_data - INTERVAL 18 MONTH
                         AND o.criacao_data < d.criacao_data) AS prior_18m,
        count(*) FILTER (o.negotiatedvalue = d.negotiatedvalue
                         AND o.criacao_data >= d.criacao_data - INTERVAL 2 MONTH
                         AND (NOT $1 OR o.criacao_data < d.criacao_data)) AS same_value_2m,
        count(*) FILTER (o.criacao_data >= d.criacao_data - INTERVAL 14 MONTH
                         AND o.criacao_data < d.criacao_data - INTERVAL 10 MONTH) AS season_deals
    FROM stored_deals d LEFT JOIN stored_deals o ON o.organization_id = d.organization_id
    WHERE d.criacao_data IS NOT NULL
    GROUP BY d.main_id
)
SELECT main_id, prior_18m, same_value_2m, season_deals,
       CASE WHEN criacao_data IS NULL THEN NULL WHEN prior_18m = 0 THEN 'Cliente Novo'
            WHEN same_value_2m > 0 THEN 'Negócio Repetido' WHEN season_deals = 1 THEN 'Cliente Sazonal'
            ELSE 'Cliente Recorrente' END AS deal_status
FROM stored_deals LEFT JOIN counted USING (main_id)
