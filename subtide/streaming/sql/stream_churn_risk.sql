SELECT customer_id, churn_risk_score, risk_band
FROM churn_rescore_fixed_model JOIN customers USING (customer_id)
WHERE is_churned IS DISTINCT FROM 1 AND churn_risk_score > 30
