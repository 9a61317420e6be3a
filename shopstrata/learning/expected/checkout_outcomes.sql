-- The rows of session_checkout_model without their learned score.
SELECT
    session_id,
    min(event_time) AS started_at,
    count(*) FILTER (place > 3 AND event_type = 'checkout') > 0 AS checks_out
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY session_id
        ORDER BY event_time, event_type NULLS FIRST, page NULLS FIRST, user_id NULLS FIRST
    ) AS place
    FROM distinct_clicks
    WHERE session_id IS NOT NULL AND event_time IS NOT NULL
)
GROUP BY session_id
HAVING count(*) >= 3 AND started_at >= '2026-04-20'
