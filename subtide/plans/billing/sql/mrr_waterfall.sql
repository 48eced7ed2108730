WITH states AS (
    SELECT * FROM subscriptions
    WHERE customer_id IS NOT NULL AND event_date IS NOT NULL AND mrr_amount IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, event_date ORDER BY subscription_id DESC) = 1
),
customer_months AS (
    SELECT customer_id, last_day(unnest(
        generate_series(date_trunc('month', min(event_date)), DATE '2024-06-01', INTERVAL 1 MONTH)
    )) AS event_date
    FROM states
    GROUP BY customer_id
),
balances AS (
    SELECT date_trunc('month', customer_months.event_date)::DATE AS report_month, mrr_amount AS now,
           lag(mrr_amount, 1, 0) OVER history AS was,
           count(*) FILTER (mrr_amount != 0) OVER (history ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS paid
    FROM customer_months ASOF JOIN states USING (customer_id, event_date)
    WINDOW history AS (PARTITION BY customer_id ORDER BY customer_months.event_date)
)
SELECT report_month, sum(was)::DECIMAL(20, 2) AS opening_mrr,
       coalesce(sum(now - was) FILTER (was = 0 AND paid = 0), 0)::DECIMAL(20, 2) AS new_mrr,
       coalesce(sum(now - was) FILTER (was = 0 AND paid > 0), 0)::DECIMAL(20, 2) AS reactivated_mrr,
       coalesce(sum(now - was) FILTER (was != 0 AND now != 0 AND now > was), 0)::DECIMAL(20, 2) AS expansion_mrr,
       coalesce(sum(now - was) FILTER (was != 0 AND now != 0 AND now < was), 0)::DECIMAL(20, 2) AS contraction_mrr,
       coalesce(sum(now - was) FILTER (now = 0), 0)::DECIMAL(20, 2) AS churned_mrr,
       sum(now)::DECIMAL(20, 2) AS closing_mrr
FROM balances
GROUP BY ALL
