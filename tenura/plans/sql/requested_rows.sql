-- uses: monthly_activity
SELECT * FROM report_requests, monthly_activity
WHERE cohort_month BETWEEN cohort_start AND cohort_end
  AND (len(countries) = 0 OR list_contains(countries, customer_country))
  AND (len(categories) = 0 OR list_contains(categories, taxonomy_business_category_group))
