WITH implied AS (
    SELECT customer_id, 'new' AS event_type, signup_date AS event_date FROM customers
    UNION ALL
    SELECT customer_id, 'cancellation', churn_date FROM customers WHERE is_churned = 1 AND churn_date IS NOT NULL
),
logged AS (SELECT customer_id, event_type, list(DISTINCT event_date) AS dates FROM subscriptions GROUP BY ALL)
SELECT customer_id, event_type, event_date,
       CASE WHEN list_contains(dates, event_date) THEN 'matched'
            WHEN dates IS NOT NULL THEN 'other_date' ELSE 'missing' END AS log_status
FROM implied LEFT JOIN logged USING (customer_id, event_type)
