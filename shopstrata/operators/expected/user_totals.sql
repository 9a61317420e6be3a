SELECT
    user_id,
    count(*) FILTER (NOT is_order) AS total_clicks,
    count(*) FILTER (is_order) AS total_orders,
    coalesce(sum(amount::DECIMAL(18, 4)), 0)::DOUBLE AS total_revenue,
    if(total_clicks = 0, 0, total_orders / total_clicks) AS conversion_rate
FROM (
    SELECT user_id, false AS is_order, NULL AS amount FROM distinct_clicks
    UNION ALL
    SELECT user_id, true, amount FROM order_states
)
GROUP BY user_id, user_id IS NULL AND is_order
