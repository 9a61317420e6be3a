WITH fates AS (
    SELECT 'bronze_clickstream' AS table_name, event_time, event_time < '2026-04-06' AS moves
    FROM bronze_clickstream
    UNION ALL
    SELECT 'bronze_order_events', event_time,
        CASE
            WHEN order_id IS NULL THEN event_time < '2026-04-06'
            ELSE current_status IN ('delivered', 'cancelled')
                AND bool_and((event_time < '2026-04-06') IS TRUE) OVER (PARTITION BY order_id)
        END
    FROM bronze_order_events
    LEFT JOIN (SELECT order_id, current_status FROM order_states) USING (order_id)
)
SELECT table_name, event_time::DATE AS day,
    count(*) FILTER (moves IS NOT TRUE) AS kept_rows,
    count(*) FILTER (moves) AS archived_rows
FROM fates
GROUP BY ALL
