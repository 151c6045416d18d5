-- uses: collapse_periods
WITH lengths AS (
    SELECT if(to_date >= from_date, to_date - from_date + 1, NULL) AS length_days, count(*) AS periods
    FROM collapse_periods
    GROUP BY ALL
)
SELECT *, periods / (SELECT sum(periods) FROM lengths) AS share,
       (SELECT sum(periods) FROM lengths s WHERE s.length_days <= l.length_days)
           / (SELECT sum(periods) FROM lengths WHERE length_days IS NOT NULL) AS cumulative_share
FROM lengths l
