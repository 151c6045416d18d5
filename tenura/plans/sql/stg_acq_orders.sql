SELECT customer_id, taxonomy_business_category_group FROM acq_orders
