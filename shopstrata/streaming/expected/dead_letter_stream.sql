SELECT topic, partition_id, msg_offset, key, value,
    CASE
        WHEN value IS NULL OR octet_length(value) = 0 THEN 'empty'
        WHEN doc IS NULL THEN 'not_json_object'
        ELSE 'missing_key'
    END AS reason
FROM decoded_messages
WHERE if(topic = 'click_topic', user_id, order_id) IS NULL
