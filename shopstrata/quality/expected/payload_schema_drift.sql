WITH
members AS (
    SELECT topic, broker_time, field_name, lower(json_type(doc, '/' || field_name)) AS kind
    FROM (SELECT *, unnest(list_distinct(json_keys(doc))) AS field_name FROM topic_messages)
),
typed AS (
    SELECT *,
        CASE
            WHEN kind = 'varchar' THEN 'string'
            WHEN kind IN ('bigint', 'ubigint', 'double') THEN 'number'
            ELSE kind
        END AS json_type,
        CASE
            WHEN field_name IN ('user_id', 'timestamp') THEN 'string'
            WHEN topic = 'click_topic' THEN
                CASE WHEN field_name IN ('session_id', 'event_type', 'page') THEN 'string' END
            WHEN field_name IN ('order_id', 'status') THEN 'string'
            WHEN field_name = 'amount' THEN 'number'
            WHEN field_name = 'items' THEN 'array'
        END AS declared
    FROM members
)
SELECT topic, field_name, json_type,
    count(*) AS messages,
    min(broker_time) AS first_seen,
    max(broker_time) AS last_seen,
    declared IS NOT NULL AND json_type IN (declared, 'null') AS expected
FROM typed
GROUP BY ALL
