WITH members AS (
    SELECT date_trunc('month', signup_date)::DATE AS cohort_month, plan_tier,
           date_diff('month', signup_date, coalesce(churn_date, DATE '2024-06-30')) AS tenure
    FROM customers
)
SELECT cohort_month, months_since_signup::INT AS months_since_signup, plan_tier,
       count(*) AS cohort_size,
       count(*) FILTER (tenure >= months_since_signup) AS retained_count,
       100 * retained_count / cohort_size AS retention_pct
FROM (SELECT *, unnest(range(19)) AS months_since_signup FROM members)
GROUP BY 1, 2, 3
