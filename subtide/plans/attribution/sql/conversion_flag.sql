WITH touches AS (
    SELECT DISTINCT touchpoint_id, customer_id, (signup_date - touchpoint_date)::INT AS days
    FROM marketing_touchpoints JOIN customers USING (customer_id)
)
SELECT touchpoint_id, customer_id, days AS days_before_signup,
       if(days = min(days) FILTER (days >= 0) OVER (PARTITION BY customer_id), 1, 0) AS is_conversion
FROM touches
