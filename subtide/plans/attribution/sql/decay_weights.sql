-- Every touch row of a customer with its time-decay weight, for each half-life. The weights of a customer
-- are scaled down alike if the largest would overflow.
WITH aged AS (
    SELECT *, (signup_date - touchpoint_date) / half_life_days AS halvings
    FROM (SELECT *, unnest([3, 7, 14, 30, 60]) AS half_life_days FROM marketing_touchpoints)
    JOIN customers USING (customer_id)
)
SELECT half_life_days, touchpoint_id, customer_id, channel,
       pow(0.5, halvings - least(min(halvings) OVER (PARTITION BY customer_id, half_life_days) + 500, 0)) AS weight
FROM aged
