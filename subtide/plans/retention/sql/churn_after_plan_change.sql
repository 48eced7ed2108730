WITH changes AS (
    SELECT DISTINCT * FROM subscriptions
    WHERE event_type IN ('upgrade', 'downgrade') AND customer_id IS NOT NULL AND event_date <= DATE '2024-04-01'
),
followed AS (
    SELECT event_type, plan_tier, (
        SELECT min(later.event_date - changes.event_date) FROM subscriptions AS later
        WHERE later.customer_id = changes.customer_id AND later.event_type = 'cancellation'
          AND later.event_date - changes.event_date BETWEEN 0 AND 90
    ) AS days
    FROM changes
)
SELECT event_type, plan_tier, count(*) AS change_count, count(days) AS cancelled_count,
       100 * count(days) / count(*) AS cancelled_pct, avg(days) AS avg_days_to_cancel
FROM followed
GROUP BY ALL
