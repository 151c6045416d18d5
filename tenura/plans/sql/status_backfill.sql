-- uses: dim_customer, report_months
WITH month_ends AS (
    SELECT last_day(month_start_date) AS as_of_date
    FROM report_months
    WHERE month_start_date BETWEEN '2019-01-01' AND '2024-06-01'
),
begun AS (
    SELECT as_of_date, customer_id, if(max(to_date) >= as_of_date, 'Active', 'Expired') AS status
    FROM month_ends
    JOIN activity ON from_date <= as_of_date
    GROUP BY as_of_date, customer_id
),
counted AS (
    SELECT as_of_date, coalesce(status, 'Inactive') AS customer_status, count(*) AS n
    FROM (SELECT as_of_date, customer_id FROM month_ends, dim_customer)
    LEFT JOIN begun USING (as_of_date, customer_id)
    GROUP BY ALL
)
SELECT as_of_date, customer_status, coalesce(n, 0) AS customers
FROM (SELECT as_of_date, unnest(['Active', 'Expired', 'Inactive']) AS customer_status FROM month_ends)
LEFT JOIN counted USING (as_of_date, customer_status)
