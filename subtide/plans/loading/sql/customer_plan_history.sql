WITH states AS (
    SELECT customer_id, NULL::DATE AS day, true AS is_present, plan_tier FROM customers
    UNION ALL
    SELECT customer_id, changed_at::DATE, op != 'delete', plan_tier FROM customer_updates
    QUALIFY row_number() OVER (PARTITION BY customer_id, changed_at::DATE ORDER BY changed_at DESC, update_id DESC) = 1
),
marked AS (
    SELECT *, lead(day) OVER history AS next_day,
           lag(is_present, 1, false) OVER history AND plan_tier IS NOT DISTINCT FROM lag(plan_tier) OVER history
               AS goes_on
    FROM states
    WINDOW history AS (PARTITION BY customer_id ORDER BY day NULLS FIRST)
),
numbered AS (
    SELECT *, count(*) FILTER (NOT goes_on) OVER (PARTITION BY customer_id ORDER BY day NULLS FIRST) AS stretch
    FROM marked
    WHERE is_present
)
SELECT customer_id, stretch::INT AS version_no, plan_tier,
       first(day ORDER BY day NULLS FIRST) AS valid_from, last(next_day ORDER BY day NULLS FIRST) AS valid_to
FROM numbered
GROUP BY ALL
