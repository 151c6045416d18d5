-- uses: lifecycle_flags, dim_customer
SELECT f.customer_id, month_start_date, first_active_date, cohort_month, months_since_acquisition,
       customer_country, taxonomy_business_category_group,
       active_days, non_active_days, is_active, is_acquisition, is_reactivation, is_churn
FROM lifecycle_flags f
LEFT JOIN dim_customer d ON d.customer_id = f.customer_id
