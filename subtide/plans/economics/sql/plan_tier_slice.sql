SELECT *
FROM unit_economics_by_channel_plan
WHERE plan_tier = 'Enterprise'
