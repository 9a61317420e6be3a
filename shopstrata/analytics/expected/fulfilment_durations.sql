WITH
firsts AS (SELECT order_id, status, min(event_time) AS since FROM bronze_order_events GROUP BY ALL),
durations AS (
    SELECT stage, date_trunc('week', a.since)::DATE AS week_start,
        (epoch_us(b.since) - epoch_us(a.since)) / 1e6 AS seconds
    FROM (VALUES
        ('payment', 'placed', 'paid'), ('shipping', 'paid', 'shipped'),
        ('delivery', 'shipped', 'delivered'), ('overall', 'placed', 'delivered')
    ) AS stages(stage, from_status, to_status)
    JOIN firsts AS a ON a.status = from_status
    JOIN firsts AS b ON b.status = to_status AND b.order_id = a.order_id AND b.since >= a.since
)
SELECT stage, week_start,
    count(*) AS order_count,
    avg(seconds) AS mean_seconds,
    list(seconds ORDER BY seconds)[(order_count + 1) // 2] AS median_seconds,
    list(seconds ORDER BY seconds)[(95 * order_count + 99) // 100] AS p95_seconds
FROM durations
GROUP BY stage, week_start
