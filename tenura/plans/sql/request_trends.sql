-- uses: requested_rows
WITH series_rows AS (
    SELECT request_id AS series, * FROM requested_rows WHERE month_start_date BETWEEN month_start AND month_end
)
SELECT series AS request_id, * EXCLUDE (series) FROM ({series_rates})
