SELECT day::DATE AS date_day FROM generate_series(DATE '2015-01-01', DATE '2029-12-31', INTERVAL 1 DAY) days(day)
