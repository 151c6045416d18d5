-- uses: calendar_days, known_customer_days
SELECT date_day FROM calendar_days
WHERE date_day BETWEEN (SELECT min(date_day) FROM known_customer_days) AND DATE '2024-07-24'
