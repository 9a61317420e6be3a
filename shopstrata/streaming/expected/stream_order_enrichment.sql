SELECT partition_id, msg_offset, m.order_id, status, event_time,
    coalesce(m.user_id, o.user_id) AS user_id,
    coalesce(m.amount, o.amount) AS amount,
    o.order_id IS NOT NULL AS known_order
FROM decoded_messages AS m
LEFT JOIN known_orders AS o ON o.order_id = m.order_id
WHERE topic = 'order_topic' AND m.order_id IS NOT NULL
