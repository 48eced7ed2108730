WITH members AS (
    SELECT date_trunc('month', signup_date)::DATE AS cohort_month, plan_tier,
           date_diff('month', signup_date, coalesce(churn_date, DATE '2024-06-30')) AS tenure
    FROM customers
)
SELECT cohort_month, count(*) AS cohort_size,
       100 * count(*) FILTER (tenure >= 0) / count(*) AS m0,
       100 * count(*) FILTER (tenure >= 1) / count(*) AS m1,
       100 * count(*) FILTER (tenure >= 2) / count(*) AS m2,
       100 * count(*) FILTER (tenure >= 3) / count(*) AS m3,
       100 * count(*) FILTER (tenure >= 4) / count(*) AS m4,
       100 * count(*) FILTER (tenure >= 5) / count(*) AS m5,
       100 * count(*) FILTER (tenure >= 6) / count(*) AS m6,
       100 * count(*) FILTER (tenure >= 7) / count(*) AS m7,
       100 * count(*) FILTER (tenure >= 8) / count(*) AS m8,
       100 * count(*) FILTER (tenure >= 9) / count(*) AS m9,
       100 * count(*) FILTER (tenure >= 10) / count(*) AS m10,
       100 * count(*) FILTER (tenure >= 11) / count(*) AS m11,
       100 * count(*) FILTER (tenure >= 12) / count(*) AS m12,
       100 * count(*) FILTER (tenure >= 13) / count(*) AS m13,
       100 * count(*) FILTER (tenure >= 14) / count(*) AS m14,
       100 * count(*) FILTER (tenure >= 15) / count(*) AS m15,
       100 * count(*) FILTER (tenure >= 16) / count(*) AS m16,
       100 * count(*) FILTER (tenure >= 17) / count(*) AS m17,
       100 * count(*) FILTER (tenure >= 18) / count(*) AS m18
FROM members
GROUP BY ALL
