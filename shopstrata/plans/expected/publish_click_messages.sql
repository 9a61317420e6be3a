SELECT
    user_id AS key,
    '{' || concat_ws(
        ',',
        '"user_id":' || to_json(user_id),
        '"session_id":' || to_json(session_id),
        '"event_type":' || to_json(event_type),
        '"page":' || to_json(page),
        '"timestamp":' || to_json("timestamp")
    ) || '}' AS value,
    user_id, session_id, event_type, page, "timestamp"
FROM bronze_clickstream
WHERE user_id IS NOT NULL
