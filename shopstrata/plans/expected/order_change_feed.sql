WITH
order_log AS (
    FROM bronze_order_events JOIN order_snapshots USING (snapshot_id)
    WHERE committed_at <= '2026-04-27 00:00:00+00'
)
SELECT
    new.order_id,
    if(old.order_id IS NULL, 'insert', 'update') AS change,
    old.user_id AS old_user_id, new.user_id AS new_user_id,
    old.current_status AS old_status, new.current_status AS new_status,
    old.amount AS old_amount, new.amount AS new_amount
FROM known_orders AS new
LEFT JOIN orders_time_travel AS old ON old.order_id = new.order_id
WHERE old.order_id IS NULL
    OR old.user_id IS DISTINCT FROM new.user_id
    OR old.current_status IS DISTINCT FROM new.current_status
    OR old.amount IS DISTINCT FROM new.amount
