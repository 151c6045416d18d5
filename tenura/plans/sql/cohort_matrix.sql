-- uses: monthly_activity
SELECT cohort_month,
       count(*) FILTER (tenure = 0) AS cohort_size,
       avg(points) FILTER (tenure = 0) AS m0,
       avg(points) FILTER (tenure = 1) AS m1, avg(points) FILTER (tenure = 2) AS m2,
       avg(points) FILTER (tenure = 3) AS m3, avg(points) FILTER (tenure = 4) AS m4,
       avg(points) FILTER (tenure = 5) AS m5, avg(points) FILTER (tenure = 6) AS m6,
       avg(points) FILTER (tenure = 7) AS m7, avg(points) FILTER (tenure = 8) AS m8,
       avg(points) FILTER (tenure = 9) AS m9, avg(points) FILTER (tenure = 10) AS m10,
       avg(points) FILTER (tenure = 11) AS m11, avg(points) FILTER (tenure = 12) AS m12
FROM (SELECT cohort_month, months_since_acquisition AS tenure, if(is_active, 100, 0) AS points FROM monthly_activity)
GROUP BY cohort_month
HAVING cohort_size > 0
