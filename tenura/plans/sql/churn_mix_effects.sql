-- uses: monthly_activity
WITH cells AS (
    SELECT month_start_date, tenure_from::BIGINT AS tenure_from,
           count(*) FILTER (months_since_acquisition BETWEEN tenure_from AND tenure_to) AS base,
           base / count(*) AS share,
           avg(is_churn::INT) FILTER (months_since_acquisition BETWEEN tenure_from AND tenure_to) AS rate
    FROM monthly_activity, (VALUES (1, 1), (2, 3), (4, 6), (7, 12), (13, 999999)) bands(tenure_from, tenure_to)
    WHERE is_churn OR (is_active AND NOT is_acquisition AND NOT is_reactivation)
    GROUP BY month_start_date, bands.tenure_from
)
SELECT n.month_start_date, n.tenure_from, n.base AS prior_active, n.rate AS churn_rate,
       (n.share - o.share) * list_avg([n.rate, o.rate]) AS mix_effect,
       coalesce(n.share * n.rate, 0) - coalesce(o.share * o.rate, 0) - mix_effect AS rate_effect
FROM cells n
JOIN cells o ON o.tenure_from = n.tenure_from AND o.month_start_date + INTERVAL 1 MONTH = n.month_start_date
WHERE n.base + o.base > 0
