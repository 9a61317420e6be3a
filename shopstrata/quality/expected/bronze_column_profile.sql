WITH
profiled AS (
    SELECT 'bronze_clickstream' AS table_name,
        unnest(['user_id', 'session_id', 'event_type', 'page', 'timestamp']) AS column_name
    UNION ALL
    SELECT 'bronze_order_events', unnest(['order_id', 'user_id', 'status', 'timestamp'])
),
cells AS (
    SELECT 'bronze_clickstream' AS table_name,
        unnest(['user_id', 'session_id', 'event_type', 'page', 'timestamp']) AS column_name,
        unnest([user_id, session_id, event_type, page, "timestamp"]) AS cell
    FROM bronze_clickstream
    UNION ALL
    SELECT 'bronze_order_events',
        unnest(['order_id', 'user_id', 'status', 'timestamp']),
        unnest([order_id, user_id, status, "timestamp"])
    FROM bronze_order_events
)
SELECT table_name, column_name,
    count(frequency) AS row_count,
    count(frequency) - count(cell) AS null_count,
    count(DISTINCT cell) AS distinct_count,
    min(length(cell))::INTEGER AS min_length,
    max(length(cell))::INTEGER AS max_length,
    first(cell ORDER BY frequency DESC, cell) AS top_value,
    coalesce(max(frequency), 0) AS top_count
FROM profiled
LEFT JOIN (
    SELECT *, count(cell) OVER (PARTITION BY table_name, column_name, cell) AS frequency FROM cells
) USING (table_name, column_name)
GROUP BY ALL
