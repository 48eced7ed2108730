-- Every touch row that a model gives a share of its customer, with that share.
WITH placed AS (
    SELECT *, row_number() OVER (journey ORDER BY touchpoint_date NULLS FIRST, touchpoint_id) AS place,
           count(*) OVER journey AS touches
    FROM marketing_touchpoints
    WINDOW journey AS (PARTITION BY customer_id)
)
SELECT 'First Touch' AS attribution_model, touchpoint_id, customer_id, channel, 1::DOUBLE AS share
FROM placed WHERE place = 1
UNION ALL
SELECT 'Last Touch', touchpoint_id, customer_id, channel, 1
FROM placed WHERE place = touches
UNION ALL
SELECT 'Linear', touchpoint_id, customer_id, channel, 1 / touches
FROM placed
UNION ALL
SELECT 'Time Decay', touchpoint_id, customer_id, channel,
       weight / nullif(sum(weight) OVER (PARTITION BY customer_id), 0)
FROM decay_weights WHERE half_life_days = 7
