-- uses: customer_month_states
WITH endings AS (
    SELECT (SELECT min(taxonomy_business_category_group) FROM acq_orders o WHERE o.customer_id = s.customer_id)
               AS category,
           coalesce(min(tenure) FILTER (NOT is_active), max(tenure)) AS ending,
           NOT bool_and(is_active) AS has_churned
    FROM customer_month_states s
    GROUP BY customer_id
)
SELECT category, tenure,
       count(*) AS at_risk,
       count(*) FILTER (tenure = ending AND has_churned) AS churned,
       count(*) FILTER (tenure = ending AND NOT has_churned) AS censored,
       product((at_risk - churned) / at_risk) OVER (PARTITION BY category ORDER BY tenure) AS survival
FROM (SELECT *, unnest(generate_series(0, ending)) AS tenure FROM endings)
GROUP BY category, tenure
