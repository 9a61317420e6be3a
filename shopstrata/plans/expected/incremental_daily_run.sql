WITH
order_log AS (FROM bronze_order_events UNION ALL BY NAME FROM valid_order_messages),
distinct_clicks AS (
    SELECT * EXCLUDE (event_time) FROM bronze_clickstream
    UNION
    SELECT * EXCLUDE (event_time) FROM valid_click_messages
)
SELECT * FROM user_totals
