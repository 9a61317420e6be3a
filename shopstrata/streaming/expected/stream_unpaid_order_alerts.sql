SELECT
    order_id,
    min(event_time) FILTER (status = 'placed') AS placed_at,
    placed_at + INTERVAL 1 HOUR AS deadline,
    min(event_time) FILTER (status IN ('paid', 'cancelled')) AS settled_at
FROM valid_order_messages
GROUP BY order_id
HAVING deadline < (SELECT max(event_time) FROM valid_order_messages)
    AND (settled_at IS NULL OR settled_at > deadline)
