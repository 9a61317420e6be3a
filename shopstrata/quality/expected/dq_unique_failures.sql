SELECT order_id, count(*) AS n_records
FROM bronze_order_events
WHERE status = 'placed' AND order_id IS NOT NULL
GROUP BY ALL
HAVING n_records > 1
