WITH paid AS (SELECT customer_id, sum(amount) AS revenue FROM revenue_events GROUP BY ALL)
SELECT grouping(plan_tier) = 1 AS all_plans, grouping(industry) = 1 AS all_industries, plan_tier, industry,
       count(*) AS customer_count,
       count(*) FILTER (is_churned = 1) AS churned_count,
       100 * churned_count / customer_count AS churn_pct,
       coalesce(sum(revenue), 0)::DECIMAL(20, 2) AS total_revenue
FROM customers LEFT JOIN paid USING (customer_id)
GROUP BY CUBE (plan_tier, industry)
HAVING count(*) > 0
