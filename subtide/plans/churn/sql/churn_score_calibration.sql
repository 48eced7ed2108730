WITH scores AS (
    SELECT churn_risk_score, count(*) AS customer_count, count(*) FILTER (is_churned = 1) AS churned_count
    FROM churn_rescore_fixed_model JOIN customers USING (customer_id)
    GROUP BY ALL
)
SELECT *, churned_count / customer_count AS observed_rate,
       sum(churned_count) OVER flagged / sum(customer_count) OVER flagged AS flagged_precision,
       sum(churned_count) OVER flagged / nullif(sum(churned_count) OVER (), 0) AS flagged_recall
FROM scores
WINDOW flagged AS (ORDER BY churn_risk_score DESC)
