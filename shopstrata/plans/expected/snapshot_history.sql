SELECT *, (sum(added_rows) OVER (ORDER BY committed_at))::BIGINT AS total_rows
FROM (
    SELECT *,
        (SELECT count(*) FROM bronze_order_events WHERE snapshot_id = s.snapshot_id) AS added_rows
    FROM order_snapshots AS s
)
