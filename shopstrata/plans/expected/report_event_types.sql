SELECT event_type, count(*) AS event_count FROM bronze_clickstream GROUP BY ALL ORDER BY 2 DESC
