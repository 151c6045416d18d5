-- uses: monthly_activity
WITH series_rows AS (
    SELECT struct_pack(
               segment_level := level,
               customer_country := if(level LIKE 'country%', customer_country, NULL),
               taxonomy_business_category_group := if(level LIKE '%category', taxonomy_business_category_group, NULL)
           ) AS series, *
    FROM monthly_activity, unnest(['total', 'country', 'category', 'country_category']) levels(level)
)
SELECT unnest(series), * EXCLUDE (series) FROM ({series_rates})
