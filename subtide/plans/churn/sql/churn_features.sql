WITH plans AS (
    SELECT customer_id, count(*) FILTER (event_type IN ('upgrade', 'downgrade')) AS changes,
           avg(mrr_amount::DOUBLE) AS mrr
    FROM subscriptions
    GROUP BY ALL
),
paid AS (SELECT customer_id, sum(amount) AS revenue, max(event_date) AS last_paid FROM revenue_events GROUP BY ALL),
features AS (
    SELECT customer_id,
           coalesce(trunc((DATE '2024-06-30' - signup_date) / 30), 0)::INT AS tenure_months,
           coalesce(list_position(['Starter', 'Growth', 'Enterprise'], plan_tier), 0) AS plan_numeric,
           coalesce(is_churned, 0) AS is_churned,
           coalesce(changes, 0) AS plan_change_count,
           coalesce(mrr, 0) AS avg_mrr,
           coalesce(revenue, 0)::DECIMAL(20, 2) AS total_revenue,
           coalesce(DATE '2024-06-30' - last_paid, 0)::INT AS days_since_last_payment
    FROM customers LEFT JOIN plans USING (customer_id) LEFT JOIN paid USING (customer_id)
)
SELECT * FROM features
