-- uses: delivered_activity
WITH activity AS (FROM delivered_activity),
report_months AS (
    SELECT month::DATE AS month_start_date
    FROM generate_series(DATE '2015-01-01', DATE '2024-11-01', INTERVAL 1 MONTH) months(month)
)
SELECT * FROM ({monthly_activity})
