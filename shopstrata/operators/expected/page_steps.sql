SELECT session_id, page, event_time,
    lag(page) OVER w AS from_page,
    lag(event_time) OVER w AS from_time
FROM distinct_clicks
WHERE session_id IS NOT NULL AND page IS NOT NULL AND event_time IS NOT NULL
WINDOW w AS (PARTITION BY session_id ORDER BY event_time, page)
