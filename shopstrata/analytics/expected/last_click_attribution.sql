SELECT order_id, o.user_id, amount, ordered_at, page, session_id, event_time AS clicked_at
FROM known_orders AS o
LEFT JOIN (FROM bronze_clickstream WHERE event_type = 'product_click') AS c
    ON c.user_id = o.user_id AND event_time BETWEEN ordered_at - INTERVAL 168 HOURS AND ordered_at
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY event_time DESC, page NULLS LAST, session_id NULLS LAST
) = 1
