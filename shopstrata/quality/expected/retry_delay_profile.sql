SELECT
    topic,
    CASE
        WHEN seconds <= 1 THEN 'second'
        WHEN seconds <= 60 THEN 'minute'
        WHEN seconds <= 3600 THEN 'hour'
        WHEN seconds <= 86400 THEN 'day'
        ELSE 'longer'
    END AS horizon,
    count(*) AS events,
    sum(copies - 1)::BIGINT AS retries,
    max(seconds) AS max_seconds
FROM (
    SELECT
        topic,
        count(*) AS copies,
        (epoch_us(max(broker_time)) - epoch_us(min(broker_time))) / 1e6 AS seconds
    FROM decoded_messages
    WHERE if(topic = 'click_topic', user_id, order_id) IS NOT NULL
    GROUP BY topic, user_id, "timestamp",
        if(topic = 'click_topic', [session_id, event_type, page], NULL),
        if(topic = 'order_topic', {'id': order_id, 's': status, 'a': amount, 'i': items}, NULL)
    HAVING copies > 1
)
GROUP BY ALL
