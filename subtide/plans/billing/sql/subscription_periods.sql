WITH states AS (
    SELECT * FROM subscriptions
    WHERE customer_id IS NOT NULL AND event_date IS NOT NULL AND mrr_amount IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, event_date ORDER BY subscription_id DESC) = 1
)
SELECT customer_id, event_date AS valid_from, lead(event_date) OVER history AS valid_to,
       event_type, plan_tier, mrr_amount,
       (mrr_amount - lag(mrr_amount, 1, 0) OVER history)::DECIMAL(20, 2) AS mrr_change
FROM states
WINDOW history AS (PARTITION BY customer_id ORDER BY event_date)
