WITH members AS (
    SELECT date_trunc('month', signup_date)::DATE AS cohort_month, plan_tier,
           date_diff('month', signup_date, coalesce(churn_date, DATE '2024-06-30')) AS tenure
    FROM customers
)
SELECT cohort_month, plan_tier, count(*) AS cohort_size,
       100 * count(*) FILTER (tenure >= 1) / count(*) AS retention_pct_m1,
       100 * count(*) FILTER (tenure >= 3) / count(*) AS retention_pct_m3,
       100 * count(*) FILTER (tenure >= 6) / count(*) AS retention_pct_m6,
       100 * count(*) FILTER (tenure >= 12) / count(*) AS retention_pct_m12
FROM members
GROUP BY ALL
