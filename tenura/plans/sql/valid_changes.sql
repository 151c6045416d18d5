SELECT * FROM customer_feed
WHERE customer_id IS NOT NULL AND changed_at IS NOT NULL AND change_type IN ('insert', 'update', 'delete')
