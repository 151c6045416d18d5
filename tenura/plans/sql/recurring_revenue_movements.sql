-- uses: priced_periods, report_months
WITH yields AS (
    SELECT customer_id, subscription_id, month_start_date, arg_max(price_cents // term_months, from_date) AS cents
    FROM priced_periods
    JOIN report_months ON from_date <= last_day(month_start_date) AND to_date >= month_start_date
    GROUP BY ALL
),
revenue AS (
    SELECT customer_id, month_start_date, coalesce(sum(cents), 0) AS now,
           lag(now, 1, 0) OVER in_time AS was, sum(now) OVER in_time > now AS has_paid
    FROM (SELECT DISTINCT customer_id FROM yields) CROSS JOIN report_months
    LEFT JOIN yields USING (customer_id, month_start_date)
    GROUP BY customer_id, month_start_date
    WINDOW in_time AS (PARTITION BY customer_id ORDER BY month_start_date)
)
SELECT month_start_date, sum(was)::BIGINT AS opening_cents,
       sum(if(has_paid, 0, now))::BIGINT AS new_cents,
       sum(if(has_paid AND was = 0, now, 0))::BIGINT AS reactivation_cents,
       sum(if(0 < was AND was < now, now - was, 0))::BIGINT AS expansion_cents,
       sum(if(0 < now AND now < was, was - now, 0))::BIGINT AS contraction_cents,
       sum(if(now = 0, was, 0))::BIGINT AS churned_cents,
       sum(now)::BIGINT AS closing_cents,
       (opening_cents - contraction_cents - churned_cents) / nullif(opening_cents, 0) AS gross_retention,
       gross_retention + expansion_cents / nullif(opening_cents, 0) AS net_retention
FROM revenue
WHERE month_start_date >= (SELECT min(month_start_date) FROM yields WHERE cents > 0)
GROUP BY month_start_date
