SELECT *
FROM (
    SELECT user_id, session_id, max(event_time) AS last_added, count(*) AS adds,
        list_sort(list_distinct(list(page))) AS pages
    FROM distinct_clicks
    WHERE event_type = 'add_to_cart'
        AND user_id IS NOT NULL AND session_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY ALL
) AS cart
WHERE NOT EXISTS (
    FROM bronze_order_events
    WHERE status = 'placed' AND user_id = cart.user_id AND order_id IS NOT NULL
        AND event_time BETWEEN last_added AND last_added + INTERVAL 24 HOURS
)
