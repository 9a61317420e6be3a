SELECT
    o.topic,
    batch_id,
    CASE WHEN bool_and(committed_at IS NOT NULL) THEN max(committed_at) END AS committed_at,
    count(msg_offset) AS rows_in,
    count(msg_offset) FILTER (if(o.topic = 'click_topic', user_id, order_id) IS NULL)
        AS rows_rejected
FROM consumer_offsets AS o
LEFT JOIN decoded_messages AS m ON m.topic = o.topic AND m.partition_id = o.partition_id
    AND msg_offset >= start_offset AND msg_offset < end_offset
GROUP BY o.topic, batch_id
