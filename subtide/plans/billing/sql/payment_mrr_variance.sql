WITH states AS (
    SELECT * FROM subscriptions
    WHERE customer_id IS NOT NULL AND event_date IS NOT NULL AND mrr_amount IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, event_date ORDER BY subscription_id DESC) = 1
),
payments AS (
    SELECT DISTINCT * FROM revenue_events
    WHERE event_type = 'payment' AND customer_id IS NOT NULL AND event_date IS NOT NULL AND amount IS NOT NULL
),
priced AS (
    SELECT payments.event_date, amount, coalesce(mrr_amount, 0) AS expected
    FROM payments ASOF LEFT JOIN states USING (customer_id, event_date)
)
SELECT date_trunc('month', event_date)::DATE AS payment_month,
       CASE WHEN expected = 0 THEN 'no_subscription' WHEN amount = expected THEN 'exact'
            WHEN amount > expected THEN 'over' ELSE 'under' END AS outcome,
       count(*) AS payment_count, sum(amount)::DECIMAL(20, 2) AS paid_total,
       sum(expected)::DECIMAL(20, 2) AS expected_total
FROM priced
GROUP BY ALL
