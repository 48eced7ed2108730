WITH active AS (
    SELECT *
    FROM (
        SELECT *, last_day(DATE '2023-01-01' + to_months(unnest(range(15))::INT)) AS snapshot_date FROM customers
    )
    WHERE signup_date <= snapshot_date AND (churn_date IS NULL OR churn_date > snapshot_date)
),
plans AS (
    SELECT customer_id, snapshot_date, last(log.plan_tier ORDER BY event_date, subscription_id) AS tier,
           count(*) FILTER (event_type IN ('upgrade', 'downgrade')) AS changes, avg(mrr_amount::DOUBLE) AS mrr
    FROM active JOIN subscriptions AS log USING (customer_id)
    WHERE event_date <= snapshot_date AND recorded_at::DATE <= snapshot_date
    GROUP BY ALL
),
paid AS (
    SELECT customer_id, snapshot_date, sum(amount) AS revenue, max(event_date) AS last_paid
    FROM active JOIN revenue_events USING (customer_id)
    WHERE event_date <= snapshot_date AND recorded_at::DATE <= snapshot_date
    GROUP BY ALL
)
SELECT snapshot_date, customer_id,
       ((snapshot_date - signup_date) // 30)::INT AS tenure_months,
       coalesce(list_position(['Starter', 'Growth', 'Enterprise'], tier), 0) AS plan_numeric,
       coalesce(changes, 0) AS plan_change_count,
       coalesce(mrr, 0) AS avg_mrr,
       coalesce(revenue, 0)::DECIMAL(20, 2) AS total_revenue,
       coalesce(snapshot_date - last_paid, 0)::INT AS days_since_last_payment,
       if(churn_date - snapshot_date <= 90, 1, 0) AS churned_90d
FROM active
LEFT JOIN plans USING (customer_id, snapshot_date)
LEFT JOIN paid USING (customer_id, snapshot_date)
