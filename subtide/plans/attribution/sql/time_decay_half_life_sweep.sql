WITH paid AS (SELECT customer_id, sum(amount) AS revenue FROM revenue_events GROUP BY ALL),
shares AS (
    SELECT *, weight / nullif(sum(weight) OVER (PARTITION BY customer_id, half_life_days), 0) AS share
    FROM decay_weights JOIN paid USING (customer_id)
),
credit AS (SELECT half_life_days, channel, sum(share * revenue) AS attributed_revenue FROM shares GROUP BY ALL)
SELECT *, attributed_revenue / nullif(sum(attributed_revenue) OVER (PARTITION BY half_life_days), 0) AS revenue_share
FROM credit
