WITH covered AS (
    SELECT DISTINCT event_id, plan_tier, event_date, amount, if(event_type = 'payment', 30, 1) AS span
    FROM revenue_events LEFT JOIN customers USING (customer_id)
    WHERE amount IS NOT NULL AND event_date <= DATE '2024-06-30'
), calendar AS (
    SELECT plan_tier,
           unnest(range(date_trunc('month', min(event_date)), DATE '2024-06-30', INTERVAL 1 MONTH))::DATE AS report_month
    FROM covered
    GROUP BY plan_tier
), progress AS (
    SELECT report_month, m.plan_tier, event_date, amount, span,
           least(greatest(report_month - event_date, 0), span)::INT AS days_before,
           least(last_day(report_month) - event_date + 1, span)::INT AS days_by_end
    FROM calendar m JOIN covered c ON m.plan_tier IS NOT DISTINCT FROM c.plan_tier AND event_date <= last_day(report_month)
)
SELECT report_month, plan_tier, sum(if(event_date >= report_month, amount, 0))::DECIMAL(20,2) AS received,
       sum(amount * ((days_by_end - days_before) * 30 // span))::DOUBLE / 30 AS earned,
       sum(amount * ((span - days_by_end) * 30 // span))::DOUBLE / 30 AS deferred
FROM progress
GROUP BY ALL
