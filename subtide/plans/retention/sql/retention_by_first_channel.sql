WITH openers AS (
    SELECT customer_id, channel FROM marketing_touchpoints
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY touchpoint_date NULLS FIRST, touchpoint_id) = 1
),
customer_months AS (
    SELECT channel, date_diff('month', signup_date, DATE '2024-06-30') AS age,
           date_diff('month', signup_date, coalesce(churn_date, DATE '2024-06-30')) AS tenure,
           unnest(range(19))::INT AS months_since_signup
    FROM customers JOIN openers USING (customer_id)
    WHERE signup_date IS NOT NULL
)
SELECT channel, months_since_signup,
       count(*) FILTER (age >= months_since_signup) AS eligible_count,
       count(*) FILTER (age >= months_since_signup AND tenure >= months_since_signup) AS retained_count,
       100 * retained_count / nullif(eligible_count, 0) AS retention_pct
FROM customer_months
GROUP BY 1, 2
