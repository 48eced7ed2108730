WITH spend AS (
    SELECT channel, coalesce(sum(cost), 0)::DECIMAL(20, 2) AS total_spend,
           if(total_spend > 0, total_spend, NULL) AS divisor
    FROM marketing_touchpoints
    GROUP BY channel
),
credit AS (
    SELECT channel, attribution_model AS model, attributed_revenue AS revenue FROM attribution_comparison_by_plan
)
SELECT spend.channel, total_spend,
       coalesce(sum(revenue) FILTER (model = 'First Touch'), 0) / divisor AS first_touch_return,
       coalesce(sum(revenue) FILTER (model = 'Last Touch'), 0) / divisor AS last_touch_return,
       coalesce(sum(revenue) FILTER (model = 'Linear'), 0) / divisor AS linear_return,
       coalesce(sum(revenue) FILTER (model = 'Time Decay'), 0) / divisor AS time_decay_return
FROM spend LEFT JOIN credit ON spend.channel IS NOT DISTINCT FROM credit.channel
GROUP BY spend.channel, total_spend, divisor
