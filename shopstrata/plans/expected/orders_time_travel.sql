WITH
order_log AS (
    FROM bronze_order_events JOIN order_snapshots USING (snapshot_id)
    WHERE committed_at <= '2026-04-06 00:00:00+00'
)
SELECT * EXCLUDE (ordered_at) FROM known_orders
