-- The monthly report for each series in a table series_rows, which has the monthly table's flags.
SELECT series, month_start_date,
       count(*) FILTER (is_active) AS active_customers,
       count(*) FILTER (is_acquisition) AS new_customers,
       count(*) FILTER (is_reactivation) AS reactivated_customers,
       count(*) FILTER (is_churn) AS churned_customers,
       (active_customers - new_customers - reactivated_customers) / nullif(lag(active_customers) OVER in_time, 0)
           AS retention_rate,
       churned_customers / nullif(lag(active_customers) OVER in_time, 0) AS churn_rate,
       new_customers / nullif(active_customers, 0) AS acquisition_rate,
       reactivated_customers / nullif(active_customers, 0) AS reactivation_rate
FROM series_rows
GROUP BY series, month_start_date
WINDOW in_time AS (PARTITION BY series ORDER BY month_start_date)
