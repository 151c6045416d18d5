-- uses: monthly_activity
SELECT * FROM monthly_activity
WHERE taxonomy_business_category_group IN ('Referral', 'Partners, Retail')
  AND month_start_date BETWEEN '2023-06-15' AND '2024-07-01'
  AND cohort_month BETWEEN '2020-01-01' AND '2024-03-01'
