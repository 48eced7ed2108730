SELECT channel, date_trunc('month', signup_date)::DATE AS acquisition_month,
       sum(cost)::DECIMAL(20, 2) AS total_spend,
       count(DISTINCT customer_id) AS customers_acquired,
       total_spend::DOUBLE / customers_acquired AS cac
FROM marketing_touchpoints JOIN customers USING (customer_id)
GROUP BY 1, 2
