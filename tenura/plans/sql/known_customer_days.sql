-- uses: active_customer_days
SELECT * FROM active_customer_days WHERE customer_id IS NOT NULL
