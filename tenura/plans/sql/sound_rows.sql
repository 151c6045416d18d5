SELECT * FROM activity WHERE customer_id IS NOT NULL AND subscription_id IS NOT NULL AND from_date <= to_date
