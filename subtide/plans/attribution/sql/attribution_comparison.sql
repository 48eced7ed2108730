WITH paid AS (SELECT customer_id, sum(amount) AS revenue FROM revenue_events GROUP BY ALL)
SELECT attribution_model, channel, sum(share * revenue) AS attributed_revenue,
       trunc(round(sum(share), 6))::BIGINT AS attributed_customers
FROM model_shares JOIN paid USING (customer_id)
GROUP BY ALL
