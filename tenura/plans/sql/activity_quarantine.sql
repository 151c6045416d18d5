SELECT customer_id, subscription_id, from_date, to_date,
       CASE WHEN customer_id IS NULL THEN 'null_customer'
            WHEN subscription_id IS NULL THEN 'null_subscription'
            WHEN from_date IS NULL OR to_date IS NULL THEN 'null_date'
            WHEN to_date < from_date THEN 'reversed_dates'
            WHEN year(from_date) NOT BETWEEN 2015 AND 2029 OR year(to_date) NOT BETWEEN 2015 AND 2029
                THEN 'outside_calendar'
            WHEN copy > 1 THEN 'duplicate' END AS reason,
       count(*) AS rejected_copies
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id, subscription_id, from_date, to_date) AS copy FROM activity)
WHERE reason IS NOT NULL
GROUP BY ALL
