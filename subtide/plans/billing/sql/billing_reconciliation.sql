WITH bills AS (
    SELECT customer_id, signup_date,
           unnest(range(signup_date, coalesce(churn_date, DATE '2024-06-30'), INTERVAL 30 DAY))::DATE AS due
    FROM customers
),
payments AS (SELECT DISTINCT * FROM revenue_events WHERE event_type = 'payment' AND amount > 0),
periods AS (
    SELECT bills.customer_id, due, count(event_id) AS paid
    FROM bills LEFT JOIN payments ON payments.customer_id = bills.customer_id AND event_date BETWEEN due AND due + 29
    GROUP BY ALL
),
runs AS (
    SELECT *, count(*) FILTER (paid = 0) OVER (PARTITION BY customer_id, paid_so_far) AS unpaid_run
    FROM (SELECT *, sum(paid) OVER (PARTITION BY customer_id ORDER BY due) AS paid_so_far FROM periods)
),
payers AS (SELECT customer_id, count(*) AS all_payments FROM payments GROUP BY ALL)
SELECT customer_id, count(*)::INT AS periods_due,
       (count(*) FILTER (paid = 0))::INT AS periods_unpaid,
       (count(*) FILTER (paid >= 2))::INT AS periods_paid_twice,
       max(unpaid_run)::INT AS longest_unpaid_run,
       min(due) FILTER (paid = 0) AS first_unpaid_date,
       (coalesce(max(all_payments), 0) - sum(paid))::BIGINT AS stray_payments
FROM runs LEFT JOIN payers USING (customer_id)
GROUP BY ALL
