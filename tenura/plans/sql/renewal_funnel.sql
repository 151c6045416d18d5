-- uses: subscription_periods
SELECT p.subscription_period,
       count(*) AS due_periods,
       count(n.subscription_period) AS renewed_periods,
       count(*) FILTER (n.subscription_period_start_date <= p.subscription_period_end_date + 1) AS on_time_periods,
       renewed_periods / due_periods AS renewal_rate
FROM subscription_periods p
LEFT JOIN (FROM subscription_periods WHERE subscription_period_start_date <= '2024-07-24') n
    ON n.customer_id = p.customer_id AND n.subscription_id = p.subscription_id
   AND n.subscription_period = p.subscription_period + 1
WHERE p.customer_id IS NOT NULL AND p.subscription_id IS NOT NULL
  AND p.subscription_period_end_date BETWEEN p.subscription_period_start_date AND DATE '2024-07-23'
GROUP BY p.subscription_period
