SELECT
    day,
    count(*) FILTER (order_id IS NULL) AS total_clicks,
    count(DISTINCT user_id) AS users,
    count(order_id) AS total_orders,
    count(*) FILTER (current_status = 'cancelled') AS cancelled_orders,
    coalesce(sum(amount::DECIMAL(18, 4)), 0)::DOUBLE AS total_revenue,
    if(total_clicks = 0, 0, total_orders / total_clicks) AS conversion_rate
FROM (
    SELECT event_time::DATE AS day, user_id FROM distinct_clicks
    UNION ALL BY NAME
    SELECT ordered_at::DATE AS day, order_id, current_status, amount FROM known_orders
)
GROUP BY day
