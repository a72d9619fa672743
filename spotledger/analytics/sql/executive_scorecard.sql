-- Each seller's year in deals won and lost, ranked within their team.
WITH teams AS (
    SELECT user_id, first(equipe_id ORDER BY entry_id) AS equipe_id
    FROM lookups WHERE kind = 'user' GROUP BY user_id
), yearly AS (
    SELECT responsible_id AS user_id, year(criacao_data)::INT AS deal_year, equipe_id,
           count(*) AS deal_count, count(*) FILTER (iswon) AS won_deals,
           count(*) FILTER (islost AND iswon IS NOT TRUE) AS lost_deals,
           count(DISTINCT organization_id) AS client_count,
           ${money_sum: CASE WHEN iswon THEN netvalue END} AS won_netvalue
    FROM stored_deals LEFT JOIN teams ON teams.user_id = responsible_id
    WHERE responsible_id IS NOT NULL AND criacao_data IS NOT NULL
    GROUP BY ALL
)
SELECT *, won_deals / nullif(won_deals + lost_deals, 0) AS win_rate,
       rank() OVER (PARTITION BY deal_year, equipe_id ORDER BY won_netvalue DESC)::INT AS team_rank
FROM yearly
