WITH known AS (SELECT customer_id, true AS is_known FROM customers),
findings (table_name, finding) AS (
    SELECT 'customers', unnest([
        ('duplicate_key', 'customer_id', count(*) - count(DISTINCT customer_id)),
        ('null_value', 'customer_id', count(*) - count(customer_id)),
        ('null_value', 'company_name', count(*) - count(company_name)),
        ('null_value', 'industry', count(*) - count(industry)),
        ('null_value', 'signup_date', count(*) - count(signup_date)),
        ('null_value', 'plan_tier', count(*) - count(plan_tier)),
        ('null_value', 'is_churned', count(*) - count(is_churned)),
        ('unknown_value', 'plan_tier', count(*) FILTER (plan_tier NOT IN ('Starter', 'Growth', 'Enterprise')))
    ]) FROM customers
    UNION ALL
    SELECT 'subscriptions', unnest([
        ('duplicate_key', 'subscription_id', count(*) - count(DISTINCT subscription_id)),
        ('null_value', 'subscription_id', count(*) - count(subscription_id)),
        ('null_value', 'customer_id', count(*) - count(customer_id)),
        ('null_value', 'event_type', count(*) - count(event_type)),
        ('null_value', 'event_date', count(*) - count(event_date)),
        ('null_value', 'mrr_amount', count(*) - count(mrr_amount)),
        ('null_value', 'plan_tier', count(*) - count(plan_tier)),
        ('null_value', 'recorded_at', count(*) - count(recorded_at)),
        ('unknown_customer', 'customer_id', count(customer_id) - count(is_known)),
        ('unknown_value', 'plan_tier', count(*) FILTER (plan_tier NOT IN ('Starter', 'Growth', 'Enterprise'))),
        ('unknown_value', 'event_type',
            count(*) FILTER (event_type NOT IN ('new', 'upgrade', 'downgrade', 'cancellation')))
    ]) FROM subscriptions LEFT JOIN known USING (customer_id)
    UNION ALL
    SELECT 'marketing_touchpoints', unnest([
        ('duplicate_key', 'touchpoint_id', count(*) - count(DISTINCT touchpoint_id)),
        ('null_value', 'touchpoint_id', count(*) - count(touchpoint_id)),
        ('null_value', 'customer_id', count(*) - count(customer_id)),
        ('null_value', 'channel', count(*) - count(channel)),
        ('null_value', 'touchpoint_date', count(*) - count(touchpoint_date)),
        ('null_value', 'cost', count(*) - count(cost)),
        ('null_value', 'recorded_at', count(*) - count(recorded_at)),
        ('unknown_customer', 'customer_id', count(customer_id) - count(is_known))
    ]) FROM marketing_touchpoints LEFT JOIN known USING (customer_id)
    UNION ALL
    SELECT 'revenue_events', unnest([
        ('duplicate_key', 'event_id', count(*) - count(DISTINCT event_id)),
        ('null_value', 'event_id', count(*) - count(event_id)),
        ('null_value', 'customer_id', count(*) - count(customer_id)),
        ('null_value', 'event_date', count(*) - count(event_date)),
        ('null_value', 'amount', count(*) - count(amount)),
        ('null_value', 'event_type', count(*) - count(event_type)),
        ('null_value', 'recorded_at', count(*) - count(recorded_at)),
        ('unknown_customer', 'customer_id', count(customer_id) - count(is_known))
    ]) FROM revenue_events LEFT JOIN known USING (customer_id)
)
SELECT table_name, finding[1] AS rule, finding[2] AS column_name, finding[3] AS violations
FROM findings
