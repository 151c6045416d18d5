-- uses: monthly_activity
SELECT min(month_start_date) AS min_month, max(month_start_date) AS max_month
FROM monthly_activity
HAVING count(*) > 0
