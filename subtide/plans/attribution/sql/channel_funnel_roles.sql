WITH placed AS (
    SELECT channel, signup_date - touchpoint_date AS days,
           row_number() OVER (PARTITION BY customer_id ORDER BY touchpoint_date, touchpoint_id) AS place,
           count(*) OVER (PARTITION BY customer_id) AS places
    FROM (SELECT DISTINCT * FROM marketing_touchpoints) JOIN customers USING (customer_id)
    WHERE touchpoint_date <= signup_date
)
SELECT channel,
       count(*) FILTER (places = 1) AS sole_count,
       count(*) FILTER (places > 1 AND place = 1) AS opener_count,
       count(*) FILTER (place > 1 AND place < places) AS assist_count,
       count(*) FILTER (places > 1 AND place = places) AS closer_count,
       avg(days) AS avg_days_before_signup
FROM placed
GROUP BY ALL
