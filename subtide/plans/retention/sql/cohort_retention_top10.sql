SELECT *
FROM cohort_retention_curve
WHERE cohort_month IS NOT NULL
ORDER BY cohort_month, months_since_signup, plan_tier NULLS FIRST
LIMIT 10
