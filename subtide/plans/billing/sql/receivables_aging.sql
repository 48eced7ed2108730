WITH bills AS (
    SELECT b.customer_id, b.event_date AS due, DATE '2024-06-30' - b.event_date AS age,
           greatest(first(s.mrr_amount ORDER BY s.event_date DESC, s.subscription_id DESC), 0) AS price
    FROM billing_schedule b
    LEFT JOIN (FROM subscriptions WHERE mrr_amount IS NOT NULL) s
           ON s.customer_id = b.customer_id AND s.event_date <= b.event_date
    WHERE b.event_date <= DATE '2024-06-30'
    GROUP BY ALL
), receipts AS (
    SELECT customer_id, sum(amount) AS total
    FROM (SELECT DISTINCT * FROM revenue_events WHERE event_date <= DATE '2024-06-30')
    GROUP BY ALL
), settled AS (
    SELECT *, coalesce(total, 0) AS paid,
           price - least(price, greatest(paid + price - sum(price) OVER (PARTITION BY customer_id ORDER BY due), 0)) AS owed
    FROM bills LEFT JOIN receipts USING (customer_id)
)
SELECT customer_id, sum(price)::DECIMAL(20,2) AS billed, paid::DECIMAL(20,2) AS received,
       sum(if(age <= 30, owed, 0))::DECIMAL(20,2) AS owed_0_30,
       sum(if(age > 30 AND age <= 60, owed, 0))::DECIMAL(20,2) AS owed_31_60,
       sum(if(age > 60 AND age <= 90, owed, 0))::DECIMAL(20,2) AS owed_61_90,
       sum(if(age > 90, owed, 0))::DECIMAL(20,2) AS owed_over_90,
       min(due) FILTER (owed > 0) AS oldest_open_date,
       greatest(paid - sum(price), 0)::DECIMAL(20,2) AS credit
FROM settled
GROUP BY customer_id, paid
