WITH placed AS (
    SELECT *, date_trunc('week', touchpoint_date)::DATE - unnest([0, 7, 14, 21]) AS period_start
    FROM (SELECT DISTINCT * FROM marketing_touchpoints)
    WHERE touchpoint_date IS NOT NULL
)
SELECT period_start, channel, count(*) AS touch_count, sum(cost)::DECIMAL(20, 2) AS total_spend,
       count(*) FILTER (recorded_at::DATE - touchpoint_date > 7) AS late_count
FROM placed
GROUP BY ALL
