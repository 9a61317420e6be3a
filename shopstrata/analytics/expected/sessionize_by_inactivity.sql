SELECT * EXCLUDE (opens),
    count(*) FILTER (opens) OVER so_far AS visit_number,
    max(event_time) FILTER (opens) OVER so_far AS visit_start
FROM (
    SELECT *, coalesce(
        event_time - INTERVAL 30 MINUTES
            > lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time),
        true
    ) AS opens
    FROM distinct_clicks
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
)
WINDOW so_far AS (PARTITION BY user_id ORDER BY event_time)
