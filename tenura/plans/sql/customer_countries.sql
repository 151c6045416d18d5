SELECT customer_id, min(customer_country) AS customer_country
FROM customers
WHERE customer_id IS NOT NULL
GROUP BY customer_id
