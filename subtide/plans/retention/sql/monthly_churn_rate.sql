WITH covered AS (
    SELECT * FROM customers
    WHERE signup_date <= DATE '2024-06-30' AND (churn_date IS NULL OR churn_date >= signup_date)
),
customer_months AS (
    SELECT *, unnest(generate_series(
        (SELECT date_trunc('month', min(signup_date)) FROM covered), DATE '2024-06-01', INTERVAL 1 MONTH
    ))::DATE AS report_month
    FROM covered
)
SELECT report_month, plan_tier,
       count(*) FILTER (signup_date < report_month AND coalesce(churn_date >= report_month, true)) AS opening_count,
       count(*) FILTER (date_trunc('month', signup_date) = report_month) AS new_count,
       count(*) FILTER (date_trunc('month', churn_date) = report_month) AS churned_count,
       opening_count + new_count - churned_count AS closing_count,
       churned_count / nullif(opening_count, 0) AS churn_rate
FROM customer_months
GROUP BY 1, 2
