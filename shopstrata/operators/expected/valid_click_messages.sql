SELECT user_id, session_id, event_type, page, "timestamp", event_time
FROM decoded_messages
WHERE topic = 'click_topic' AND user_id IS NOT NULL
