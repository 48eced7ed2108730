-- The customers that ltv_cac_ratio_intervals resamples in each channel.
SELECT channel, customer_id, coalesce(sum(cost), 0) AS spend, count(*) AS touches, sum(total_revenue) AS touch_value
FROM marketing_touchpoints JOIN customer_ltv USING (customer_id)
WHERE channel IS NOT NULL AND total_revenue IS NOT NULL
GROUP BY ALL
ORDER BY ALL
