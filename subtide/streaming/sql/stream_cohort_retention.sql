WITH versions AS (
    SELECT * FROM (FROM customers UNION ALL BY NAME FROM customer_updates)
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1
),
members AS (
    SELECT date_trunc('month', signup_date)::DATE AS cohort_month, plan_tier,
           date_diff('month', signup_date, coalesce(churn_date, DATE '2024-07-31')) AS tenure
    FROM versions
    WHERE op IS DISTINCT FROM 'delete'
)
SELECT cohort_month, months_since_signup::INT AS months_since_signup, plan_tier,
       count(*) AS cohort_size,
       count(*) FILTER (tenure >= months_since_signup) AS retained_count,
       100 * retained_count / cohort_size AS retention_pct
FROM (SELECT *, unnest(range(19)) AS months_since_signup FROM members)
GROUP BY 1, 2, 3
