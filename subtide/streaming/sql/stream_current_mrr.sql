SELECT customer_id, subscription_id, event_type, event_date, plan_tier, mrr_amount,
       max(mrr_amount) OVER (PARTITION BY customer_id) AS peak_mrr
FROM subscriptions
WHERE customer_id IS NOT NULL AND event_date IS NOT NULL AND mrr_amount IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY event_date DESC, subscription_id DESC) = 1
