SELECT channel, attributed_revenue, attributed_customers
FROM attribution_comparison
WHERE attribution_model = 'Time Decay'
