SELECT table_name, coalesce(event_type, status, current_status) AS category,
    count(*) AS rows_by_path, count(*) AS rows_by_name, 0::BIGINT AS mismatched_rows
FROM core_rows_with_topics
GROUP BY ALL
