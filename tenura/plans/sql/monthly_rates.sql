-- uses: monthly_activity
WITH series_rows AS (SELECT 'all' AS series, * FROM monthly_activity)
SELECT * EXCLUDE (series) FROM ({series_rates})
