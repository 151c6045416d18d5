-- uses: winning_changes, customer_countries
SELECT customer_id, customer_country, changed_at FROM winning_changes WHERE change_type <> 'delete'
UNION ALL
SELECT customer_id, customer_country, NULL FROM customer_countries ANTI JOIN winning_changes USING (customer_id)
