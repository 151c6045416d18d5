-- uses: monthly_activity
WITH series_rows AS (
    SELECT 'selected' AS series, * FROM monthly_activity
    WHERE customer_country IN ('Aldermoor', 'São Veludo', 'Drusk, Republic of')
      AND taxonomy_business_category_group IN ('Paid Search', 'Paid Social', 'Referral')
      AND month_start_date BETWEEN '2023-01-01' AND '2024-06-01'
      AND cohort_month BETWEEN '2021-01-01' AND '2023-12-01'
)
SELECT * EXCLUDE (series) FROM ({series_rates})
