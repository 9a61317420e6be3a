SELECT p.*, c.session_id, c.event_time AS checkout_at
FROM (
    SELECT DISTINCT order_id, user_id, event_time AS placed_at
    FROM valid_order_messages
    WHERE status = 'placed' AND user_id IS NOT NULL AND event_time IS NOT NULL
) AS p
LEFT JOIN (FROM valid_click_messages WHERE event_type = 'checkout') AS c
    ON c.user_id = p.user_id AND c.event_time BETWEEN placed_at - INTERVAL 30 MINUTES AND placed_at
QUALIFY row_number() OVER (
    PARTITION BY order_id, p.user_id, placed_at ORDER BY c.event_time DESC, c.session_id NULLS LAST
) = 1
