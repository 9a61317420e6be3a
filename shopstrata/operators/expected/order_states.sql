SELECT
    order_id,
    first(user_id ORDER BY event_time NULLS FIRST, status_rank, status, user_id)
        FILTER (user_id IS NOT NULL) AS user_id,
    last(status ORDER BY event_time NULLS FIRST, status_rank, status)
        FILTER (status IS NOT NULL) AS current_status,
    first(amount ORDER BY event_time NULLS FIRST, status_rank, status, amount)
        FILTER (amount IS NOT NULL) AS amount,
    first(items ORDER BY event_time NULLS FIRST, status_rank, status,
        [coalesce('1' || item, '0') FOR item IN items]) FILTER (items IS NOT NULL) AS items,
    first(event_time ORDER BY event_time NULLS FIRST) AS first_event_time,
    max(event_time) AS last_event_time
FROM ranked_events
GROUP BY order_id
