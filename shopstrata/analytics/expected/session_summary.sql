SELECT
    session_id,
    count(*) AS click_count,
    count(DISTINCT user_id) AS users,
    count(DISTINCT page) AS pages,
    min(event_time) AS started_at,
    max(event_time) AS ended_at,
    first(page ORDER BY event_time, page) FILTER (page IS NOT NULL) AS entry_page,
    last(page ORDER BY event_time, page) FILTER (page IS NOT NULL) AS exit_page,
    count(*) FILTER (event_type = 'checkout') > 0 AS checked_out
FROM distinct_clicks
WHERE session_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY session_id
