-- uses: linked_accounts
WITH regrouped AS (
    SELECT group_id AS customer_id, subscription_id, from_date, to_date
    FROM activity
    LEFT JOIN linked_accounts USING (customer_id)
),
series_rows AS (WITH activity AS (FROM regrouped) SELECT 'groups' AS series, * FROM ({lifecycle_flags}))
SELECT * EXCLUDE (series) FROM ({series_rates})
