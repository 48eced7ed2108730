-- What ltv_prediction learns from.
WITH aged AS (
    SELECT customer_id, signup_date, amount, event_date - signup_date AS age
    FROM customers LEFT JOIN revenue_events USING (customer_id)
    WHERE signup_date <= DATE '2024-04-01'
)
SELECT customer_id,
       coalesce(sum(amount) FILTER (age BETWEEN 0 AND 89), 0) AS early_revenue,
       count(*) FILTER (age BETWEEN 0 AND 89) AS early_count,
       if(signup_date <= DATE '2023-07-01', coalesce(sum(amount) FILTER (age BETWEEN 0 AND 364), 0), NULL)
           AS year_revenue
FROM aged
GROUP BY customer_id, signup_date
