WITH paid AS (SELECT customer_id, sum(amount) AS revenue FROM revenue_events GROUP BY ALL),
shares AS (
    SELECT *, round(weight, 1) / nullif(sum(round(weight, 1)) OVER (PARTITION BY customer_id), 0) AS share
    FROM decay_weights JOIN paid USING (customer_id)
    WHERE half_life_days = 7
)
SELECT channel, sum(share * revenue) AS attributed_revenue,
       trunc(round(sum(share), 6))::BIGINT AS attributed_customers
FROM shares
GROUP BY ALL
