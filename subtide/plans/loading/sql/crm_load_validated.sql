WITH all_rows (table_name, id, customer_id, day, money) AS (
    SELECT 'customers', customer_id, customer_id, signup_date, 0 FROM customers
    UNION ALL SELECT 'subscriptions', subscription_id, customer_id, event_date, mrr_amount FROM subscriptions
    UNION ALL SELECT 'revenue_events', event_id, customer_id, event_date, amount FROM revenue_events
    UNION ALL
    SELECT 'marketing_touchpoints', touchpoint_id, customer_id, touchpoint_date, cost FROM marketing_touchpoints
),
judged AS (
    SELECT table_name, CASE
        WHEN row_number() OVER (PARTITION BY table_name, id) > 1 THEN 'repeat'
        WHEN customer_id IS NULL OR day IS NULL OR money IS NULL THEN 'missing_value'
        WHEN customer_id NOT IN (SELECT customer_id FROM customers WHERE signup_date IS NOT NULL)
            THEN 'unknown_customer'
        ELSE 'accepted' END AS outcome
    FROM all_rows
)
SELECT table_name, outcome, count(*) AS row_count
FROM judged
GROUP BY ALL
