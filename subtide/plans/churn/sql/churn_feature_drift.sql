WITH observations AS (
    SELECT snapshot_date = DATE '2023-12-31' AS is_earlier,
           unnest(['tenure_months', 'plan_numeric', 'plan_change_count', 'avg_mrr', 'total_revenue',
                   'days_since_last_payment']) AS predictor,
           unnest([tenure_months, plan_numeric, plan_change_count, avg_mrr, total_revenue,
                   days_since_last_payment]::DOUBLE[]) AS value
    FROM churn_feature_snapshots
    WHERE snapshot_date IN (DATE '2023-12-31', DATE '2024-03-31')
),
bins AS (
    SELECT predictor, count(*) FILTER (is_earlier) AS earlier, count(*) FILTER (NOT is_earlier) AS later,
           sum(value) FILTER (is_earlier) AS earlier_sum, sum(value) FILTER (NOT is_earlier) AS later_sum
    FROM observations
    GROUP BY predictor, round(3 * asinh(value))
),
shares AS (
    SELECT *, (earlier + 0.5) / sum(earlier + 0.5) OVER (PARTITION BY predictor) AS p,
           (later + 0.5) / sum(later + 0.5) OVER (PARTITION BY predictor) AS q
    FROM bins
)
SELECT predictor, sum(earlier_sum) / sum(earlier) AS earlier_mean, sum(later_sum) / sum(later) AS later_mean,
       if(sum(earlier) > 0 AND sum(later) > 0, sum((q - p) * ln(q / p)), NULL) AS stability_index,
       CASE WHEN stability_index >= 0.25 THEN 'major' WHEN stability_index >= 0.1 THEN 'moderate'
            WHEN stability_index IS NOT NULL THEN 'none' END AS drift
FROM shares
GROUP BY predictor
