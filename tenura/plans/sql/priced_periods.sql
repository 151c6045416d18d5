-- uses: collapse_periods
SELECT customer_id, subscription_id, from_date, to_date, price_cents, term_months
FROM collapse_periods
JOIN period_prices USING (customer_id, subscription_id, from_date)
WHERE from_date <= to_date AND revision IS NOT NULL AND price_cents >= 0 AND term_months >= 1
QUALIFY row_number() OVER (
    PARTITION BY customer_id, subscription_id, from_date ORDER BY revision DESC, price_cents DESC, term_months DESC
) = 1
