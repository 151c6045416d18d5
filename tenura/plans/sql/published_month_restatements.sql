-- uses: lifecycle_flags, delivered_activity
SELECT customer_id, month_start_date,
       o.active_days AS old_active_days, n.active_days AS new_active_days,
       o.is_acquisition AS old_is_acquisition, n.is_acquisition AS new_is_acquisition,
       o.is_reactivation AS old_is_reactivation, n.is_reactivation AS new_is_reactivation,
       o.is_churn AS old_is_churn, n.is_churn AS new_is_churn
FROM (WITH activity AS (FROM delivered_activity) FROM ({lifecycle_flags})) n
LEFT JOIN lifecycle_flags o USING (customer_id, month_start_date)
WHERE customer_id IS NOT NULL
  AND (old_active_days IS DISTINCT FROM new_active_days
       OR old_is_acquisition IS DISTINCT FROM new_is_acquisition
       OR old_is_reactivation IS DISTINCT FROM new_is_reactivation
       OR old_is_churn IS DISTINCT FROM new_is_churn)
