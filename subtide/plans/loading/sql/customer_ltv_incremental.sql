SELECT customer_id, sum(amount)::DECIMAL(20, 2) AS total_revenue, count(*) AS payment_count,
       min(event_date) AS first_payment_date, max(event_date) AS last_payment_date
FROM revenue_events
WHERE customer_id IS NOT NULL
GROUP BY ALL
