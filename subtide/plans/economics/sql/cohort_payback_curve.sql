WITH members AS (
    SELECT customer_id, date_trunc('month', signup_date)::DATE AS cohort_month, plan_tier
    FROM customers WHERE signup_date <= DATE '2024-06-30'
),
spent AS (SELECT customer_id, sum(cost) AS cost FROM marketing_touchpoints GROUP BY ALL),
earned AS (
    SELECT cohort_month, plan_tier, date_diff('month', cohort_month, event_date) AS age, sum(amount) AS amount
    FROM members JOIN revenue_events USING (customer_id)
    GROUP BY ALL
),
cohort_months AS (
    SELECT cohort_month, plan_tier,
           unnest(generate_series(0, date_diff('month', cohort_month, DATE '2024-06-01')))::INT AS months_since_signup,
           count(*) AS cohort_size, coalesce(sum(cost), 0)::DECIMAL(20, 2) AS acquisition_spend
    FROM members LEFT JOIN spent USING (customer_id)
    GROUP BY 1, 2
),
curve AS (
    SELECT *, (
        SELECT coalesce(sum(amount), 0) FROM earned
        WHERE earned.cohort_month = own.cohort_month AND earned.plan_tier IS NOT DISTINCT FROM own.plan_tier
          AND age <= months_since_signup
    )::DECIMAL(20, 2) AS cumulative_revenue
    FROM cohort_months AS own
)
SELECT *, cumulative_revenue::DOUBLE / cohort_size AS cumulative_ltv,
       cumulative_revenue >= acquisition_spend AS is_paid_back
FROM curve
