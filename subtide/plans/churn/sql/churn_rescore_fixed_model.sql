WITH margins AS (
    SELECT customer_id,
           -2.3 + 0.07 * tenure_months - 0.25 * plan_numeric + 0.15 * plan_change_count - 0.001 * avg_mrr
           - 0.0001 * total_revenue + 0.03 * days_since_last_payment AS z
    FROM churn_features
)
SELECT customer_id,
       1 / (1 + exp(least(-z, 700))) AS churn_probability,
       trunc(round(100 * churn_probability, 6))::INT AS churn_risk_score,
       if(churn_risk_score <= 30, 'Low', if(churn_risk_score <= 60, 'Medium', 'High')) AS risk_band,
       DATE '2024-06-30' AS scored_date
FROM margins
