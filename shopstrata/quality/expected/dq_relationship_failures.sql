SELECT 'user_id' AS column_name, user_id AS bad_value, count(*) AS n_records
FROM order_states AS o
WHERE user_id IS NOT NULL AND NOT EXISTS (FROM bronze_clickstream WHERE user_id = o.user_id)
GROUP BY ALL
UNION ALL
SELECT 'snapshot_id', snapshot_id::VARCHAR, count(*)
FROM bronze_order_events
WHERE snapshot_id NOT IN (SELECT snapshot_id FROM order_snapshots)
GROUP BY ALL
