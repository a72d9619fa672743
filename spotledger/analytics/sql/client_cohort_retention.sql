-- How many of each quarter's first-time buyers buy again in later quarters.
WITH purchases AS (
    SELECT *, date_trunc('quarter', min(criacao_data) OVER (PARTITION BY organization_id))::DATE
              AS cohort_quarter
    FROM stored_deals WHERE iswon AND organization_id IS NOT NULL AND criacao_data IS NOT NULL
), cohorts AS (
    SELECT cohort_quarter, count(DISTINCT organization_id) AS cohort_size FROM purchases GROUP BY ALL
)
SELECT cohort_quarter, date_diff('quarter', cohort_quarter, criacao_data)::INT AS quarters_since,
       count(DISTINCT organization_id) AS active_clients, cohort_size,
       ${money_sum: netvalue} AS netvalue, count(DISTINCT organization_id) / cohort_size AS retention
FROM purchases JOIN cohorts USING (cohort_quarter)
GROUP BY cohort_quarter, quarters_since, cohort_size
