-- uses: known_customer_days
SELECT customer_id, row_number() OVER in_time AS spell_number, spell_start, spell_end, spell_days,
       spell_start - lag(spell_end) OVER in_time - 1 AS gap_days_before
FROM (
    SELECT customer_id, min(date_day) AS spell_start, max(date_day) AS spell_end, count(*) AS spell_days
    FROM (SELECT *, date_day - (row_number() OVER (PARTITION BY customer_id ORDER BY date_day))::INT AS run
          FROM known_customer_days)
    GROUP BY customer_id, run
)
WINDOW in_time AS (PARTITION BY customer_id ORDER BY spell_start)
