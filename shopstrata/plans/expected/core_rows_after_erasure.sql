WITH
listed AS (
    SELECT user_id
    FROM (FROM bronze_clickstream UNION ALL BY NAME FROM bronze_order_events)
    WHERE user_id IS NOT NULL
    GROUP BY user_id
    HAVING max(event_time) < '2026-04-06'
),
their_orders AS (SELECT order_id FROM bronze_order_events SEMI JOIN listed USING (user_id)),
click_log AS (FROM bronze_clickstream ANTI JOIN listed USING (user_id)),
order_log AS (
    FROM bronze_order_events
    ANTI JOIN listed USING (user_id)
    ANTI JOIN their_orders USING (order_id)
),
distinct_clicks AS (SELECT DISTINCT * FROM click_log)
SELECT * FROM core_rows
