SELECT *, failures = 0 AS passed
FROM (
    SELECT 'stg_clickstream' AS model, 'user_id' AS column_name, 'not_null' AS rule,
        count(*) AS failures
    FROM distinct_clicks WHERE user_id IS NULL
    UNION ALL
    SELECT 'stg_clickstream', 'session_id', 'not_null', count(*)
    FROM distinct_clicks WHERE session_id IS NULL
    UNION ALL
    SELECT 'stg_orders', 'order_id', 'not_null', count(*) FROM order_states WHERE order_id IS NULL
    UNION ALL
    SELECT 'stg_orders', 'order_id', 'unique', count(order_id)
    FROM (SELECT order_id FROM order_states GROUP BY ALL HAVING count(*) > 1)
    UNION ALL
    SELECT 'stg_orders', 'current_status', 'not_null', count(*)
    FROM order_states WHERE current_status IS NULL
    UNION ALL
    SELECT 'stg_orders', 'current_status', 'accepted_values', count(DISTINCT current_status)
    FROM order_states
    WHERE current_status NOT IN ('placed', 'paid', 'shipped', 'delivered', 'cancelled')
    UNION ALL
    SELECT 'user_summary', 'user_id', 'not_null', count(*) FROM user_totals WHERE user_id IS NULL
    UNION ALL
    SELECT 'user_summary', 'user_id', 'unique', count(user_id)
    FROM (SELECT user_id FROM user_totals GROUP BY ALL HAVING count(*) > 1)
)
