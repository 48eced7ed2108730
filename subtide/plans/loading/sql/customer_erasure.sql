WITH erased AS (
    SELECT customer_id AS erased_id
    FROM customer_updates
    GROUP BY ALL
    HAVING last(op ORDER BY changed_at, update_id) = 'delete'
), stored (table_name, customer_id, amount, is_row) AS (
    SELECT unnest(['customers', 'churn_risk_scores']), customer_id, NULL, true FROM customers
    UNION ALL SELECT 'subscriptions', customer_id, mrr_amount, true FROM subscriptions
    UNION ALL SELECT 'marketing_touchpoints', customer_id, cost, true FROM marketing_touchpoints
    UNION ALL SELECT 'revenue_events', customer_id, amount, true FROM revenue_events
), listed (table_name) AS (
    VALUES ('customers'), ('subscriptions'), ('marketing_touchpoints'), ('revenue_events'), ('churn_risk_scores')
)
SELECT table_name, count(is_row) AS rows_before, count(is_row) - count(erased_id) AS rows_after,
       count(DISTINCT erased_id) AS erased_customers,
       (sum(amount) FILTER (erased_id IS NULL))::DECIMAL(20,2) AS money_after
FROM listed LEFT JOIN stored USING (table_name) LEFT JOIN erased ON customer_id = erased_id
GROUP BY ALL
