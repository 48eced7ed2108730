SELECT churn_risk_score, risk_band, count(*) AS customer_count
FROM churn_rescore_fixed_model
GROUP BY ALL
