SELECT date_trunc('month', event_date)::DATE AS revenue_month,
       coalesce(sum(amount) FILTER (recorded_at < TIMESTAMP '2024-07-01'), 0)::DECIMAL(20, 2) AS closed_revenue,
       count(*) FILTER (recorded_at >= TIMESTAMP '2024-07-01') AS late_count,
       coalesce(sum(amount), 0)::DECIMAL(20, 2) AS restated_revenue,
       late_count > 0 AS is_restated
FROM (SELECT DISTINCT * FROM revenue_events)
WHERE event_date <= DATE '2024-06-30'
GROUP BY 1
