SELECT
    topic,
    reason,
    count(*) AS messages,
    coalesce(sum(octet_length(rejected.value)), 0)::BIGINT AS size_bytes,
    count(DISTINCT partition_id) AS partitions,
    count(coalesce(user_id, order_id)) AS recoverable
FROM dead_letter_stream AS rejected
JOIN decoded_messages USING (topic, partition_id, msg_offset)
GROUP BY ALL
