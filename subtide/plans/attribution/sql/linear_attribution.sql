WITH paid AS (SELECT customer_id, sum(amount) AS revenue FROM revenue_events GROUP BY ALL),
shares AS (
    SELECT channel, revenue, 1 / count(*) OVER (PARTITION BY customer_id) AS share
    FROM marketing_touchpoints JOIN paid USING (customer_id)
)
SELECT channel, sum(share) AS weighted_conversions, sum(share * revenue) AS attributed_revenue
FROM shares
GROUP BY ALL
