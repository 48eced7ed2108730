WITH paid AS (SELECT customer_id, sum(amount) AS revenue FROM revenue_events GROUP BY ALL),
teams AS (
    SELECT customer_id, coalesce(revenue, 0)::DOUBLE AS worth, list(DISTINCT channel) AS channels
    FROM marketing_touchpoints JOIN customers USING (customer_id) LEFT JOIN paid USING (customer_id)
    WHERE channel IS NOT NULL
    GROUP BY ALL
)
SELECT channel, count(*) AS customers_touched, sum(part) AS attributed_revenue
FROM (SELECT unnest(channels) AS channel, worth / len(channels) AS part FROM teams)
GROUP BY ALL
