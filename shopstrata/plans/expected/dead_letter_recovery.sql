SELECT topic, partition_id, msg_offset,
    if(topic = 'click_topic', 'bronze.order_events', 'bronze.clickstream_events') AS landed_in,
    coalesce(order_id, user_id) AS event_id,
    event_time
FROM decoded_messages
WHERE if(topic = 'click_topic', user_id, order_id) IS NULL AND event_id IS NOT NULL
