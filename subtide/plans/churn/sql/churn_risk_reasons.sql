WITH terms AS (
    SELECT customer_id, is_churned,
           unnest(['tenure_months', 'plan_numeric', 'plan_change_count', 'avg_mrr', 'total_revenue',
                   'days_since_last_payment']) AS main_reason,
           unnest([tenure_months, plan_numeric, plan_change_count, avg_mrr, total_revenue,
                   days_since_last_payment]::DOUBLE[]) AS customer_value,
           unnest([0.07, -0.25, 0.15, -0.001, -0.0001, 0.03]) AS weight
    FROM churn_features
),
compared AS (
    SELECT *, avg(customer_value) OVER (PARTITION BY main_reason) AS typical_value,
           weight * (customer_value - typical_value) AS added_log_odds
    FROM terms
    WHERE is_churned != 1
)
SELECT customer_id, churn_risk_score, risk_band, main_reason, customer_value, typical_value, added_log_odds
FROM compared JOIN churn_rescore_fixed_model USING (customer_id)
WHERE risk_band != 'Low'
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY added_log_odds DESC, main_reason DESC) = 1
