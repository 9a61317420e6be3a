SELECT *, lag(status) OVER w AS from_status, lag(event_time) OVER w AS from_time
FROM (
    SELECT DISTINCT order_id, status, status_rank, event_time
    FROM ranked_events
    WHERE order_id IS NOT NULL AND status IS NOT NULL AND event_time IS NOT NULL
)
WINDOW w AS (PARTITION BY order_id ORDER BY event_time, status_rank, status)
