SELECT month::DATE AS month_start_date
FROM generate_series(DATE '2015-01-01', DATE '2024-07-01', INTERVAL 1 MONTH) months(month)
