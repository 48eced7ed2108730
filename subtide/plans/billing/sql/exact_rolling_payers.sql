-- What approx_rolling_payers estimates.
WITH calendar AS (SELECT DATE '2023-01-01' + range::INT AS report_date FROM range(547)),
payments AS (
    SELECT DISTINCT * FROM revenue_events WHERE event_type = 'payment' AND amount > 0 AND customer_id IS NOT NULL
)
SELECT report_date, coalesce(sum(amount), 0) AS revenue, count(DISTINCT customer_id) AS payers
FROM calendar LEFT JOIN payments ON event_date BETWEEN report_date - 29 AND report_date
GROUP BY ALL
