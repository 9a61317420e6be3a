SELECT
    ['week_status', 'week', 'status', 'total'][grouping(week_start, current_status) + 1] AS grain,
    week_start,
    current_status,
    count(*) AS order_count,
    count(DISTINCT user_id) AS buyers,
    coalesce(sum(amount::DECIMAL(18, 4)), 0)::DOUBLE AS revenue,
    revenue / nullif(count(amount), 0) AS mean_amount
FROM (SELECT *, date_trunc('week', ordered_at)::DATE AS week_start FROM known_orders)
GROUP BY CUBE (week_start, current_status)
