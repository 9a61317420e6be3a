SELECT order_id, user_id, status, amount, items, "timestamp", event_time
FROM decoded_messages
WHERE topic = 'order_topic' AND order_id IS NOT NULL
