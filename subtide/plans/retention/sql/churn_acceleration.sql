SELECT date_trunc('month', churn_date)::DATE AS churn_month, plan_tier, count(*) AS churned_count,
       lag(churned_count) OVER (PARTITION BY plan_tier ORDER BY churn_month) AS prev_month_churn,
       churned_count - prev_month_churn AS churn_acceleration
FROM customers
WHERE is_churned = 1 AND churn_date IS NOT NULL
GROUP BY 1, 2
