WITH observed AS (
    SELECT * FROM (SELECT *, unnest([DATE '2024-03-31', DATE '2024-06-30']) AS scored_on FROM customers)
    WHERE signup_date <= scored_on
),
plans AS (
    SELECT customer_id, scored_on, count(*) FILTER (event_type IN ('upgrade', 'downgrade')) AS changes,
           avg(mrr_amount::DOUBLE) AS mrr
    FROM observed JOIN subscriptions USING (customer_id)
    WHERE event_date <= scored_on
    GROUP BY ALL
),
paid AS (
    SELECT customer_id, scored_on, sum(amount) AS revenue, max(event_date) AS last_paid
    FROM observed JOIN revenue_events USING (customer_id)
    WHERE event_date <= scored_on
    GROUP BY ALL
),
features AS (
    SELECT customer_id, scored_on, (scored_on - signup_date) // 30 AS tenure_months,
           coalesce(list_position(['Starter', 'Growth', 'Enterprise'], plan_tier), 0) AS plan_numeric,
           coalesce(changes, 0) AS plan_change_count, coalesce(mrr, 0) AS avg_mrr,
           coalesce(revenue, 0)::DECIMAL(20, 2) AS total_revenue,
           coalesce(scored_on - last_paid, 0) AS days_since_last_payment
    FROM observed LEFT JOIN plans USING (customer_id, scored_on) LEFT JOIN paid USING (customer_id, scored_on)
),
scored AS (
    SELECT *, -2.3 + 0.07 * tenure_months - 0.25 * plan_numeric + 0.15 * plan_change_count - 0.001 * avg_mrr
              - 0.0001 * total_revenue + 0.03 * days_since_last_payment AS z,
           1 / (1 + exp(least(-z, 700))) AS churn_probability,
           trunc(round(100 * churn_probability, 6))::INT AS churn_risk_score,
           if(churn_risk_score <= 30, 'Low', if(churn_risk_score <= 60, 'Medium', 'High')) AS risk_band
    FROM features
)
SELECT coalesce(march.risk_band, 'New') AS from_band, june.risk_band AS to_band, count(*) AS customer_count,
       avg(june.churn_risk_score - march.churn_risk_score) AS avg_score_change
FROM (FROM scored WHERE scored_on = DATE '2024-06-30') AS june
LEFT JOIN (FROM scored WHERE scored_on = DATE '2024-03-31') AS march USING (customer_id)
GROUP BY ALL
