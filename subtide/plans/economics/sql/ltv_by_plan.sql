WITH paid AS (SELECT customer_id, sum(amount) AS revenue FROM revenue_events GROUP BY ALL),
accounts AS (
    SELECT plan_tier, revenue::DOUBLE AS revenue,
           date_diff('month', signup_date, coalesce(churn_date, DATE '2024-06-30')) AS tenure
    FROM customers LEFT JOIN paid USING (customer_id)
)
SELECT plan_tier, count(*) AS customer_count, avg(revenue) AS avg_ltv,
       trunc(avg(tenure))::INT AS avg_lifetime_months,
       avg(if(tenure > 0, revenue / tenure, 0)) AS avg_monthly_value
FROM accounts
GROUP BY ALL
