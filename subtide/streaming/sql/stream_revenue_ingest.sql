SELECT event_date, plan_tier, count(*) AS event_count, sum(amount)::DECIMAL(20, 2) AS revenue
FROM (SELECT DISTINCT * FROM revenue_events) LEFT JOIN customers USING (customer_id)
WHERE customer_id IS NOT NULL AND event_date IS NOT NULL AND amount IS NOT NULL
GROUP BY ALL
