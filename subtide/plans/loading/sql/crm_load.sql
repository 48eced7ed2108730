SELECT 'customers' AS table_name, count(*) AS row_count, count(DISTINCT customer_id) AS customer_count,
       min(signup_date) AS first_date, max(signup_date) AS last_date, NULL::DECIMAL(20, 2) AS money_total
FROM customers
UNION ALL
SELECT 'subscriptions', count(*), count(DISTINCT customer_id),
       min(event_date), max(event_date), sum(mrr_amount)::DECIMAL(20, 2)
FROM subscriptions
UNION ALL
SELECT 'marketing_touchpoints', count(*), count(DISTINCT customer_id),
       min(touchpoint_date), max(touchpoint_date), sum(cost)::DECIMAL(20, 2)
FROM marketing_touchpoints
UNION ALL
SELECT 'revenue_events', count(*), count(DISTINCT customer_id),
       min(event_date), max(event_date), sum(amount)::DECIMAL(20, 2)
FROM revenue_events
