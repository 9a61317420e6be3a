SELECT
    topic,
    broker_time::DATE AS day,
    count(*) AS messages,
    count(*) FILTER (broker_time > event_time + INTERVAL 1 MINUTE) AS late_minute,
    count(*) FILTER (broker_time > event_time + INTERVAL 1 HOUR) AS late_hour,
    count(*) FILTER (high_water > event_time) AS out_of_order,
    greatest(max(epoch_us(high_water) - epoch_us(event_time)), 0) / 1e6 AS max_disorder_seconds
FROM (
    SELECT *, max(event_time) OVER (
        PARTITION BY topic, partition_id ORDER BY msg_offset
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS high_water
    FROM decoded_messages
    WHERE event_time IS NOT NULL
)
GROUP BY ALL
