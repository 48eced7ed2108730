WITH states AS (
    SELECT * FROM subscriptions
    WHERE customer_id IS NOT NULL AND event_date IS NOT NULL AND mrr_amount IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, event_date ORDER BY subscription_id DESC) = 1
),
customer_months AS (
    SELECT customer_id, date_trunc('month', signup_date)::DATE AS cohort_month, plan_tier,
           last_day(unnest(generate_series(cohort_month, DATE '2024-06-01', INTERVAL 1 MONTH))) AS event_date
    FROM customers
),
balances AS (
    SELECT cohort_month, own.plan_tier, date_diff('month', cohort_month, own.event_date)::INT AS months_since_signup,
           coalesce(mrr_amount, 0) AS mrr,
           first_value(mrr) OVER (PARTITION BY customer_id ORDER BY own.event_date) AS opening
    FROM customer_months AS own ASOF LEFT JOIN states USING (customer_id, event_date)
)
SELECT cohort_month, plan_tier, months_since_signup,
       sum(opening)::DECIMAL(20, 2) AS starting_mrr, sum(mrr)::DECIMAL(20, 2) AS current_mrr,
       100 * sum(mrr)::DOUBLE / sum(opening) AS net_retention_pct,
       100 * sum(least(mrr, opening))::DOUBLE / sum(opening) AS gross_retention_pct
FROM balances
WHERE opening > 0
GROUP BY ALL
