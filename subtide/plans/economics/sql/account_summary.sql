WITH marketing AS (
    SELECT customer_id, count(*) AS touches, sum(cost) AS cost,
           first(channel ORDER BY touchpoint_date NULLS FIRST, touchpoint_id) AS first_channel
    FROM marketing_touchpoints
    GROUP BY ALL
),
plans AS (
    SELECT customer_id, last(mrr_amount ORDER BY event_date, subscription_id) AS current_mrr
    FROM subscriptions
    WHERE mrr_amount IS NOT NULL AND event_date <= DATE '2024-06-30'
    GROUP BY ALL
),
paid AS (
    SELECT customer_id, sum(amount) AS revenue, max(event_date) AS last_revenue_date FROM revenue_events GROUP BY ALL
)
SELECT customer_id, company_name, plan_tier, coalesce(touches, 0) AS touch_count,
       coalesce(cost, 0)::DECIMAL(20, 2) AS acquisition_cost, first_channel, current_mrr,
       coalesce(revenue, 0)::DECIMAL(20, 2) AS total_revenue, last_revenue_date,
       (total_revenue - acquisition_cost)::DECIMAL(20, 2) AS net_value
FROM customers
LEFT JOIN marketing USING (customer_id)
LEFT JOIN plans USING (customer_id)
LEFT JOIN paid USING (customer_id)
