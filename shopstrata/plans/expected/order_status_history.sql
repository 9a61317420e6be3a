SELECT
    order_id,
    (row_number() OVER w)::INTEGER AS version,
    status,
    event_time AS valid_from,
    lead(event_time) OVER w AS valid_to,
    valid_to IS NULL AS is_current
FROM status_steps
WHERE status IS DISTINCT FROM from_status
WINDOW w AS (PARTITION BY order_id ORDER BY event_time, status_rank, status)
