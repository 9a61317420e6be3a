SELECT partition_id, msg_offset, order_id, user_id, status, amount, items, "timestamp", event_time
FROM decoded_messages AS m
WHERE topic = 'order_topic' AND NOT EXISTS (
    FROM consumer_offsets AS o
    WHERE o.topic = m.topic AND o.partition_id = m.partition_id
        AND o.committed_at IS NOT NULL AND o.end_offset > m.msg_offset
)
