-- The ten largest clients of each channel and year, by the value of their won items.
WITH totals AS (
    SELECT year(criacao_data)::INT AS deal_year, channel_id, organization_id,
           ${money_sum: i.netvalue} AS netvalue, count(DISTINCT main_id) AS deal_count
    FROM stored_items i JOIN stored_deals USING (main_id)
    WHERE channel_id IS NOT NULL AND NOT isgroupingproduct
      AND iswon AND organization_id IS NOT NULL AND criacao_data IS NOT NULL
    GROUP BY ALL
)
SELECT deal_year, channel_id,
       row_number() OVER (PARTITION BY deal_year, channel_id
                          ORDER BY netvalue DESC, organization_id)::INT AS client_rank,
       organization_id, name, netvalue, deal_count
FROM totals LEFT JOIN stored_organizations USING (organization_id)
QUALIFY client_rank <= 10
