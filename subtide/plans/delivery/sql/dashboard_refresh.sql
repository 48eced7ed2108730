WITH published (dataset, plan_tier, control) AS (
    SELECT 'cohort_retention_curve', plan_tier, retained_count::DOUBLE FROM cohort_retention_curve
    UNION ALL
    SELECT 'unit_economics_by_channel_plan', plan_tier, total_spend FROM unit_economics_by_channel_plan
    UNION ALL
    SELECT 'attribution_comparison_by_plan', plan_tier, attributed_revenue FROM attribution_comparison_by_plan
    UNION ALL
    SELECT 'churn_risk_scores', plan_tier, 1 FROM customers
)
SELECT dataset, plan_tier, count(*) AS row_count, sum(control) AS control_total
FROM published
GROUP BY ALL
