WITH paid AS (SELECT customer_id, sum(amount) AS revenue FROM revenue_events GROUP BY ALL),
journeys AS (
    SELECT customer_id, revenue, list(channel ORDER BY touchpoint_date NULLS FIRST, touchpoint_id) AS channels
    FROM marketing_touchpoints JOIN paid USING (customer_id) JOIN customers USING (customer_id)
    GROUP BY ALL
),
ends AS (
    SELECT unnest(['First Touch', 'Last Touch']) AS model, unnest([channels[1], channels[-1]]) AS channel, revenue
    FROM journeys
)
SELECT model, channel, count(*) AS attributed_customers, sum(revenue)::DECIMAL(20, 2) AS attributed_revenue
FROM ends
GROUP BY ALL
