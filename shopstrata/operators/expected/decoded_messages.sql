-- Every message with the fields of both feeds.
SELECT *,
    CASE WHEN regexp_matches("timestamp", '^\d{4}-\d\d-\d\d') THEN
        try_cast("timestamp" AS TIMESTAMPTZ)
    END AS event_time
FROM (
    SELECT *,
        doc ->> 'user_id' AS user_id,
        doc ->> 'session_id' AS session_id,
        doc ->> 'event_type' AS event_type,
        doc ->> 'page' AS page,
        doc ->> 'order_id' AS order_id,
        doc ->> 'status' AS status,
        CASE WHEN json_type(doc, 'amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN
            try_cast(doc ->> 'amount' AS DOUBLE)
        END AS amount,
        CASE WHEN json_type(doc, 'items') = 'ARRAY' THEN doc ->> '$.items[*]' END AS items,
        doc ->> 'timestamp' AS "timestamp"
    FROM topic_messages
)
