WITH versions AS (
    SELECT * FROM (FROM customers UNION ALL BY NAME FROM customer_updates)
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1
)
SELECT customer_id, company_name, industry, signup_date, plan_tier, is_churned, churn_date
FROM versions
WHERE op IS DISTINCT FROM 'delete'
