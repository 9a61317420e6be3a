WITH
layouts AS (
    SELECT unnest(tables) AS table_name, names
    FROM (VALUES
        (['bronze.clickstream_events', 'silver.clickstream_events'],
            'user_id session_id event_type page timestamp event_time'),
        (['bronze.order_events'], 'order_id user_id status amount items timestamp event_time'),
        (['silver.order_events'],
            'order_id user_id current_status amount items first_event_time last_event_time'),
        (['gold.user_summary'], 'user_id total_clicks total_orders total_revenue conversion_rate')
    ) AS listed(tables, names)
),
typed AS (
    SELECT table_name, column_name,
        CASE
            WHEN column_name IN ('total_clicks', 'total_orders') THEN 'bigint'
            WHEN column_name IN ('amount', 'total_revenue', 'conversion_rate') THEN 'double'
            WHEN column_name LIKE '%event_time' THEN 'timestamp'
            WHEN column_name = 'items' THEN 'array<string>'
            ELSE 'string'
        END AS data_type,
        data_type IN ('bigint', 'double') AS is_number
    FROM layouts, unnest(string_split(names, ' ')) AS listed(column_name)
),
stored AS (SELECT * FROM core_rows_with_topics),
cells AS (
    SELECT typed.*, whole, whole ->> column_name AS cell
    FROM typed LEFT JOIN (SELECT table_name, to_json(stored) AS whole FROM stored) USING (table_name)
)
SELECT table_name, column_name, 'orc' AS table_format, data_type,
    count(whole) AS row_count,
    count(whole) - count(cell) AS null_count,
    CASE WHEN NOT is_number THEN count(DISTINCT cell) END AS distinct_count,
    CASE WHEN is_number THEN coalesce(fsum(TRY_CAST(cell AS DOUBLE)), 0) END AS total
FROM cells
GROUP BY table_name, column_name, data_type, is_number
