SELECT customer_id, plan_tier, signup_date, date_trunc('month', signup_date)::DATE AS cohort_month,
       sum(amount)::DECIMAL(20, 2) AS total_revenue,
       count(event_id) AS payment_count,
       date_diff('month', signup_date, coalesce(churn_date, DATE '2024-06-30'))::INT AS months_active
FROM customers LEFT JOIN revenue_events USING (customer_id)
GROUP BY ALL
