SELECT customer_id, churn_risk_score, risk_band, scored_date
FROM churn_rescore_fixed_model
