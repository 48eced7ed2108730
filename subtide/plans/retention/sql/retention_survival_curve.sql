WITH spells AS (
    SELECT plan_tier, coalesce(churn_date <= DATE '2024-06-30', false) AS churns,
           if(churns, churn_date, DATE '2024-06-30') - signup_date AS duration
    FROM customers
    WHERE signup_date <= DATE '2024-06-30' AND (churn_date IS NULL OR churn_date >= signup_date)
),
durations AS (
    SELECT plan_tier, duration::INT AS tenure_days,
           (sum(count(*)) OVER (PARTITION BY plan_tier ORDER BY duration DESC))::BIGINT AS at_risk,
           count(*) FILTER (churns) AS churned_count
    FROM spells
    GROUP BY plan_tier, duration
)
SELECT *, product(1 - churned_count / at_risk) OVER (PARTITION BY plan_tier ORDER BY tenure_days) AS survival
FROM durations
WHERE churned_count > 0
