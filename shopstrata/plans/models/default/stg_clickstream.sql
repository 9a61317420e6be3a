-- Each click once. event_time follows from timestamp, so copies agree in all six columns.
SELECT DISTINCT user_id, session_id, event_type, page, `timestamp`, event_time
FROM {bronze_clicks}
