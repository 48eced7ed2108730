-- What approx_cac_rollup estimates.
WITH signups AS (SELECT customer_id, date_trunc('month', signup_date)::DATE AS acquisition_month FROM customers)
SELECT grouping(channel) = 1 AS all_channels, grouping(acquisition_month) = 1 AS all_months,
       channel, acquisition_month, sum(cost) AS total_spend, count(DISTINCT customer_id) AS customer_count
FROM marketing_touchpoints JOIN signups USING (customer_id)
GROUP BY CUBE (channel, acquisition_month)
