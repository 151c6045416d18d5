-- uses: priced_periods, report_months
WITH bills AS (FROM priced_periods WHERE from_date >= DATE '2015-01-01'),
accounts AS (
    SELECT customer_id, month_start_date, min(from_date) AS first_billed, sum(price_cents) AS so_far,
           sum(if(from_date >= month_start_date, price_cents, 0)) AS in_month
    FROM bills JOIN report_months ON from_date <= last_day(month_start_date)
    GROUP BY ALL
)
SELECT category, year(first_billed) AS cohort_year, date_diff('month', first_billed, month_start_date) AS tenure,
       count(*) AS eligible_customers, sum(in_month)::BIGINT AS billed_cents, sum(so_far)::BIGINT AS cumulative_cents,
       avg(so_far) AS lifetime_value_cents
FROM accounts
LEFT JOIN (SELECT customer_id, min(taxonomy_business_category_group) AS category FROM acq_orders GROUP BY ALL)
    USING (customer_id)
GROUP BY ALL
