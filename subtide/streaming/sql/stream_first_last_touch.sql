SELECT customer_id,
       first(channel ORDER BY touchpoint_date NULLS FIRST, touchpoint_id) AS first_channel,
       first(touchpoint_date ORDER BY touchpoint_date NULLS FIRST) AS first_date,
       last(channel ORDER BY touchpoint_date NULLS FIRST, touchpoint_id) AS last_channel,
       max(touchpoint_date) AS last_date,
       count(*) AS touch_count, sum(cost)::DECIMAL(20, 2) AS total_cost
FROM (SELECT DISTINCT * FROM marketing_touchpoints)
WHERE customer_id IS NOT NULL
GROUP BY ALL
