-- uses: monthly_activity
WITH counts AS (
    SELECT customer_country AS country, month_start_date AS month,
           count(*) FILTER (is_churn) AS churned, count(*) FILTER (is_active) AS active
    FROM monthly_activity
    GROUP BY ALL
),
based AS (
    SELECT c.*, coalesce(p.active, 0) AS base
    FROM counts c
    LEFT JOIN counts p ON p.country IS NOT DISTINCT FROM c.country AND date_diff('month', p.month, c.month) = 1
),
pooled AS (
    SELECT c.country, c.month, c.churned, c.base, sum(p.churned) AS past_churned, sum(p.base) AS past_base
    FROM based c
    JOIN based p ON p.country IS NOT DISTINCT FROM c.country AND date_diff('month', p.month, c.month) BETWEEN 1 AND 6
    GROUP BY ALL
)
SELECT country AS customer_country, month AS month_start_date, churned AS churned_customers, base AS prior_active,
       churned / base AS churn_rate,
       past_churned / past_base AS baseline_rate,
       (churned * past_base - base * past_churned) / sqrt(base * past_churned * (past_base - past_churned)) AS z_score,
       z_score > 3 AS is_spike
FROM pooled
WHERE base > 0 AND past_churned > 0 AND past_churned < past_base
