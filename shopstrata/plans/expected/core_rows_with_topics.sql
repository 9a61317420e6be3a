WITH
click_log AS (FROM bronze_clickstream UNION ALL BY NAME FROM valid_click_messages),
order_log AS (FROM bronze_order_events UNION ALL BY NAME FROM valid_order_messages),
distinct_clicks AS (
    SELECT DISTINCT ON (user_id, session_id, event_type, page, "timestamp") *
    FROM click_log
    ORDER BY event_time NULLS FIRST
)
SELECT * FROM core_rows
