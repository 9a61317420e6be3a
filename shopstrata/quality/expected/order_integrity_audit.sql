SELECT order_id, unnest(list_distinct(problems)) AS problem, event_rows, last_event_time
FROM (
    SELECT order_id, count(*) AS event_rows, max(event_time) AS last_event_time, [
        CASE WHEN count(*) FILTER (status = 'placed') = 0 THEN 'no_placement' END,
        CASE WHEN count(user_id) = 0 THEN 'no_user' END,
        CASE WHEN count(amount) = 0 THEN 'no_amount' END,
        CASE WHEN count(DISTINCT user_id) > 1 THEN 'conflicting_user' END,
        CASE WHEN count(DISTINCT amount) > 1 THEN 'conflicting_amount' END,
        CASE WHEN count(DISTINCT items) > 1 THEN 'conflicting_items' END,
        CASE WHEN bool_or(event_time IS NULL) THEN 'untimed_event' END
    ] AS problems
    FROM bronze_order_events
    WHERE order_id IS NOT NULL
    GROUP BY order_id
)
