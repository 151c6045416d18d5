-- uses: subscription_periods, delivered_activity
SELECT n.*,
       CASE WHEN o.subscription_period IS NULL THEN 'inserted'
            WHEN n IS DISTINCT FROM o THEN 'updated'
            ELSE 'unchanged' END AS change_kind
FROM (WITH activity AS (FROM delivered_activity) FROM ({subscription_periods})) n
LEFT JOIN subscription_periods o
    ON o.customer_id IS NOT DISTINCT FROM n.customer_id
   AND o.subscription_id IS NOT DISTINCT FROM n.subscription_id
   AND o.subscription_period_start_date IS NOT DISTINCT FROM n.subscription_period_start_date
