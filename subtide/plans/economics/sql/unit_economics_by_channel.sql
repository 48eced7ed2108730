WITH paid AS (
    SELECT customer_id, sum(amount) AS revenue FROM revenue_events JOIN customers USING (customer_id) GROUP BY ALL
),
totals AS (
    SELECT channel, sum(cost)::DECIMAL(20, 2) AS total_spend,
           count(DISTINCT customer_id) AS customers_acquired,
           if(customers_acquired = 0, 0, total_spend::DOUBLE / nullif(customers_acquired, 0)) AS cac,
           avg(revenue::DOUBLE) FILTER (channel IS NOT NULL) AS avg_ltv
    FROM marketing_touchpoints LEFT JOIN paid USING (customer_id)
    GROUP BY 1
)
SELECT *, if(cac > 0, avg_ltv / cac, 0) AS ltv_cac_ratio,
       if(ltv_cac_ratio >= 3, 'Healthy', if(ltv_cac_ratio >= 1, 'Warning', 'Unhealthy')) AS health_status
FROM totals
