WITH signups AS (
    SELECT DISTINCT * FROM subscriptions
    WHERE event_type = 'new' AND customer_id IS NOT NULL AND event_date IS NOT NULL
),
touches AS (SELECT DISTINCT * FROM marketing_touchpoints)
SELECT subscription_id, signups.customer_id, event_date, count(touchpoint_id) AS touch_count,
       coalesce(sum(cost), 0)::DECIMAL(20, 2) AS touch_cost, max(touchpoint_date) AS last_touch_date
FROM signups
LEFT JOIN touches ON touches.customer_id = signups.customer_id AND event_date - touchpoint_date BETWEEN 1 AND 89
GROUP BY ALL
