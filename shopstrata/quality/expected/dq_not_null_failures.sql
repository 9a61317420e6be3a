SELECT 'stg_clickstream' AS model, 'user_id' AS column_name, user_id, session_id,
    NULL::VARCHAR AS order_id, event_time
FROM distinct_clicks WHERE user_id IS NULL
UNION ALL
SELECT 'stg_clickstream', 'session_id', user_id, session_id, NULL, event_time
FROM distinct_clicks WHERE session_id IS NULL
UNION ALL
SELECT 'stg_orders', 'order_id', NULL, NULL, order_id, last_event_time
FROM order_states WHERE order_id IS NULL
UNION ALL
SELECT 'stg_orders', 'current_status', NULL, NULL, order_id, last_event_time
FROM order_states WHERE current_status IS NULL
