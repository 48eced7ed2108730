WITH lines AS (
    SELECT 'cohort_retention_milestones' AS report, cohort_month AS report_month, plan_tier, retention_pct_m12 AS figure,
           row_number() OVER (ORDER BY cohort_month NULLS FIRST, plan_tier NULLS FIRST) AS line_no
    FROM cohort_retention_milestones
    UNION ALL BY NAME
    SELECT 'churn_acceleration' AS report, churn_month AS report_month, plan_tier, churned_count AS figure,
           row_number() OVER (ORDER BY plan_tier NULLS FIRST, churn_month) AS line_no
    FROM churn_acceleration
    UNION ALL BY NAME
    SELECT 'cac_by_channel_month' AS report, acquisition_month AS report_month, channel, cac AS figure,
           row_number() OVER (ORDER BY channel NULLS FIRST, acquisition_month NULLS FIRST) AS line_no
    FROM cac_by_channel_month
    UNION ALL BY NAME
    SELECT 'ltv_by_plan' AS report, plan_tier, avg_ltv AS figure,
           row_number() OVER (ORDER BY round(avg_ltv, 4) DESC, plan_tier NULLS FIRST) AS line_no
    FROM ltv_by_plan
    UNION ALL BY NAME
    SELECT *, row_number() OVER (PARTITION BY report ORDER BY model, round(figure, 4) DESC, channel NULLS FIRST) AS line_no
    FROM (
        SELECT 'linear_attribution' AS report, NULL AS model, channel, attributed_revenue AS figure FROM linear_attribution
        UNION ALL
        SELECT 'first_last_touch', model, channel, attributed_revenue FROM first_last_touch
        UNION ALL
        SELECT 'attribution_comparison', attribution_model, channel, attributed_revenue FROM attribution_comparison
    )
)
SELECT report, line_no, report_month, model, channel, plan_tier, figure::DOUBLE AS figure
FROM lines
