SELECT customer_id, customer_country FROM customers
