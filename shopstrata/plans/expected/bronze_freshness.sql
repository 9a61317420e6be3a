SELECT
    committed_at::DATE AS day,
    count(*) AS added_rows,
    count(*) FILTER (delay > 3600) AS stale_rows,
    max(delay) AS max_delay_seconds,
    nullif(max(gap), 0) AS longest_gap_seconds
FROM (
    SELECT
        committed_at,
        (epoch_us(committed_at) - epoch_us(event_time)) / 1e6 AS delay,
        (epoch_us(committed_at) - epoch_us(lag(committed_at) OVER by_commit)) / 1e6 AS gap
    FROM bronze_order_events JOIN order_snapshots USING (snapshot_id)
    WINDOW by_commit AS (ORDER BY committed_at)
)
GROUP BY ALL
