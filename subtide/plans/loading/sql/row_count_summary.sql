WITH all_rows AS (
    SELECT customer_id FROM customers
    UNION ALL BY NAME SELECT subscription_id FROM subscriptions
    UNION ALL BY NAME SELECT touchpoint_id FROM marketing_touchpoints
    UNION ALL BY NAME SELECT event_id FROM revenue_events
)
SELECT count(customer_id) AS customer_count, count(subscription_id) AS subscription_count,
       count(touchpoint_id) AS touchpoint_count, count(event_id) AS revenue_count
FROM all_rows
