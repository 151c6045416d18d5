-- uses: customer_month_states
SELECT s.month_start_date, p.state AS from_state, s.state AS to_state, count(*) AS customers,
       count(*) / sum(count(*)) OVER (PARTITION BY s.month_start_date, p.state) AS share
FROM customer_month_states s
JOIN customer_month_states p ON p.customer_id = s.customer_id AND p.tenure = s.tenure - 1
GROUP BY s.month_start_date, p.state, s.state
