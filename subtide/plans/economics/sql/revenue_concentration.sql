WITH paid AS (SELECT customer_id, sum(amount) AS revenue FROM revenue_events GROUP BY ALL),
ranked AS (
    SELECT revenue AS own_revenue,
           ceil(100 * row_number() OVER (ORDER BY revenue DESC, customer_id) / count(*) OVER ())::INT AS top_percent
    FROM customers JOIN paid USING (customer_id)
    WHERE revenue IS NOT NULL
),
percents AS (
    SELECT top_percent, count(*) AS customer_count, sum(own_revenue)::DECIMAL(20, 2) AS revenue,
           min(own_revenue)::DECIMAL(20, 2) AS min_revenue
    FROM ranked
    GROUP BY ALL
)
SELECT *, (sum(revenue) OVER (ORDER BY top_percent))::DOUBLE / nullif(sum(revenue) OVER (), 0) AS cumulative_share
FROM percents
