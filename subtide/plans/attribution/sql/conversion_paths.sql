WITH paid AS (SELECT customer_id, sum(amount) AS revenue FROM revenue_events GROUP BY ALL),
debuts AS (
    SELECT * FROM marketing_touchpoints
    WHERE customer_id IS NOT NULL AND channel IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, channel ORDER BY touchpoint_date NULLS FIRST, touchpoint_id
    ) = 1
),
journeys AS (
    SELECT customer_id, string_agg(channel, ' > ' ORDER BY touchpoint_date NULLS FIRST, touchpoint_id) AS path
    FROM debuts
    GROUP BY ALL
),
won AS (SELECT customer_id, coalesce(revenue, 0) AS worth FROM customers LEFT JOIN paid USING (customer_id))
SELECT path, count(*) AS journey_count, count(worth) AS converted_count,
       count(worth) / count(*) AS conversion_rate, coalesce(sum(worth), 0)::DECIMAL(20, 2) AS revenue
FROM journeys LEFT JOIN won USING (customer_id)
GROUP BY ALL
