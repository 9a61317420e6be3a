WITH
midnights AS (
    SELECT unnest(generate_series(
        date_trunc('day', min(event_time)), max(event_time), INTERVAL 1 DAY
    )) + INTERVAL 1 DAY AS midnight
    FROM status_steps
)
SELECT
    midnight::DATE - 1 AS day,
    status,
    count(*) AS open_orders,
    count(*) FILTER (event_time < midnight - INTERVAL 72 HOURS) AS stuck_orders
FROM (
    FROM midnights JOIN status_steps ON event_time < midnight
    QUALIFY row_number() OVER (
        PARTITION BY midnight, order_id ORDER BY event_time DESC, status_rank DESC, status DESC
    ) = 1
)
WHERE status IN ('placed', 'paid', 'shipped')
GROUP BY ALL
