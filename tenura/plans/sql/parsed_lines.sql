WITH split AS (
    SELECT *, file_name[:-5] AS table_name, table_name = 'activity' AS is_activity,
           regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",][^,]*|),)*') AS well_quoted,
           [nullif(if(field[1] = '"', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1)] AS fields
    FROM export_lines
    WHERE file_name IN ('customers.csv', 'activity.csv', 'acq_orders.csv') AND line_no <> 1 AND line_text <> ''
),
typed AS (
    SELECT *,
           if(is_activity, fields[1:2], fields[1:1]) AS id_texts,
           if(is_activity, fields[3:4], []) AS date_texts,
           [if(regexp_full_match(text, '[+-]?[0-9]+'), try_cast(text AS BIGINT), NULL) FOR text IN id_texts] AS ids,
           [if(regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND text >= '0001', try_cast(text AS DATE), NULL)
            FOR text IN date_texts] AS dates
    FROM split
)
SELECT line_id, export_date, file_name, chunk_id, line_no, line_text, table_name,
       ids[1] AS customer_id,
       if(table_name = 'customers', fields[2], NULL) AS customer_country,
       ids[2] AS subscription_id, dates[1] AS from_date, dates[2] AS to_date,
       if(table_name = 'acq_orders', fields[2], NULL) AS taxonomy_business_category_group,
       CASE WHEN NOT well_quoted THEN 'quoting'
            WHEN len(fields) <> if(is_activity, 4, 2) THEN 'field_count'
            WHEN list_count(ids) < list_count(id_texts) THEN 'bad_id'
            WHEN list_count(dates) < list_count(date_texts) THEN 'bad_date' END AS reason
FROM typed
