SELECT status, count(*) AS status_count FROM bronze_order_events GROUP BY ALL ORDER BY 2 DESC
