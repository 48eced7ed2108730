WITH paid_days AS (
    SELECT DISTINCT customer_id, event_date FROM revenue_events
    WHERE event_type = 'payment' AND amount > 0 AND customer_id IS NOT NULL AND event_date <= DATE '2024-06-30'
)
SELECT customer_id, event_date AS last_paid_date,
       lead(event_date) OVER (PARTITION BY customer_id ORDER BY event_date) AS resumed_date,
       (coalesce(resumed_date, DATE '2024-06-30') - event_date)::INT AS gap_days
FROM paid_days
QUALIFY gap_days > 45
