-- uses: delivered_activity, winning_changes, customers_upsert
WITH customers AS (SELECT customer_id, customer_country FROM customers_upsert),
activity AS (
    FROM delivered_activity ANTI JOIN (FROM winning_changes WHERE change_type = 'delete') USING (customer_id)
),
report_months AS (
    SELECT month::DATE AS month_start_date
    FROM generate_series(DATE '2015-01-01', DATE '2024-11-01', INTERVAL 1 MONTH) months(month)
),
subscribers AS (FROM ({customer_bounds}) JOIN customers USING (customer_id)),
renewed AS (FROM ({subscription_periods}) LEFT JOIN customers USING (customer_id) WHERE subscription_period > 1)
SELECT month_start_date, customer_country,
       count(*) FILTER (is_active) AS active_customers,
       count(*) FILTER (is_acquisition) AS new_customers,
       count(*) FILTER (is_reactivation) AS reactivated_customers,
       count(*) FILTER (is_churn) AS churned_customers,
       (SELECT count(*) FROM subscribers s LEFT JOIN acq_orders USING (customer_id)
        WHERE s.cohort_month = m.month_start_date AND s.customer_country IS NOT DISTINCT FROM m.customer_country)
           AS joined_customers,
       (SELECT count(*) FROM subscribers s LEFT JOIN acq_orders USING (customer_id)
        WHERE s.cohort_month = m.month_start_date AND s.customer_country IS NOT DISTINCT FROM m.customer_country
          AND latest_end_date >= DATE '2024-11-15') AS joined_still_active,
       (SELECT count(*) FROM renewed r
        WHERE date_trunc('month', subscription_period_start_date) = m.month_start_date
          AND r.customer_country IS NOT DISTINCT FROM m.customer_country) AS renewals
FROM ({monthly_activity}) m
GROUP BY month_start_date, customer_country
