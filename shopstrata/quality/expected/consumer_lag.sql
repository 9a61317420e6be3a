SELECT
    topic,
    partition_id,
    count(*) AS messages,
    min(msg_offset) AS first_offset,
    max(msg_offset) + 1 AS next_offset,
    next_offset - first_offset - messages AS missing_offsets,
    committed_offset,
    count(*) FILTER ((msg_offset < committed_offset) IS NOT TRUE) AS unread,
    min(broker_time) FILTER ((msg_offset < committed_offset) IS NOT TRUE) AS oldest_unread
FROM topic_messages
LEFT JOIN (
    SELECT topic, partition_id, max(end_offset) AS committed_offset
    FROM consumer_offsets WHERE committed_at IS NOT NULL GROUP BY ALL
) USING (topic, partition_id)
GROUP BY topic, partition_id, committed_offset
