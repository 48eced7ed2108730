SELECT customers.plan_tier, risk_band, count(*) AS customer_count,
       coalesce(sum(account_summary.current_mrr), 0)::DECIMAL(20, 2) AS current_mrr,
       coalesce(sum(churn_probability * account_summary.current_mrr), 0) AS expected_mrr_loss
FROM churn_rescore_fixed_model
JOIN account_summary USING (customer_id)
JOIN customers USING (customer_id)
WHERE is_churned IS DISTINCT FROM 1
GROUP BY customers.plan_tier, risk_band
