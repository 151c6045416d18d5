-- uses: delivered_activity, report_months, customer_countries
WITH activity AS (FROM delivered_activity),
entries AS (
    SELECT market, month_start_date, from_date, price_cents::HUGEINT AS price, to_date - from_date + 1 AS days,
           price * least(last_day(month_start_date) - from_date + 1, days) // days AS earned_after,
           price * least(greatest(month_start_date - from_date, 0), days) // days AS earned_before
    FROM ({priced_periods})
    JOIN report_months ON from_date <= last_day(month_start_date)
    LEFT JOIN customer_countries USING (customer_id)
    LEFT JOIN country_markets USING (customer_country)
    WHERE from_date >= DATE '2015-01-01' AND to_date <= DATE '2029-12-31'
)
SELECT market, month_start_date, sum(if(from_date >= month_start_date, price, 0))::BIGINT AS billed_cents,
       sum(earned_after - earned_before)::BIGINT AS earned_cents, sum(price - earned_after)::BIGINT AS deferred_cents
FROM entries
GROUP BY ALL
