-- The rows of order_cancellation_risk without their learned score.
SELECT
    order_id,
    min(event_time) FILTER (status = 'placed') AS placed_at,
    count(*) FILTER (status = 'cancelled') > 0 AS cancelled
FROM bronze_order_events
WHERE order_id IS NOT NULL
GROUP BY order_id
HAVING placed_at >= '2026-04-20'
