-- What comparing a faultless copy gives.
SELECT
    table_name,
    event_time::DATE AS day,
    sum(copies)::BIGINT AS source_rows,
    sum(copies)::BIGINT AS target_rows,
    count(*) AS distinct_rows,
    max(event_time) AS last_event_time,
    0::BIGINT AS mismatched_rows
FROM (
    SELECT 'bronze_clickstream' AS table_name, *, count(*) AS copies
    FROM bronze_clickstream GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'bronze_order_events' AS table_name, *, count(*) AS copies
    FROM bronze_order_events GROUP BY ALL
)
GROUP BY table_name, day
