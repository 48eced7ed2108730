WITH bills AS (
    SELECT customer_id, signup_date,
           unnest(range(signup_date, coalesce(churn_date, DATE '2024-06-30'), INTERVAL 30 DAY))::DATE AS due
    FROM customers
)
SELECT customer_id, ((due - signup_date) // 30 + 1)::INT AS billing_no, due AS event_date
FROM bills
