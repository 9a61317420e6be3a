SELECT table_name, coalesce(event_time, last_event_time)::DATE AS day,
    count(*) FILTER (NOT is_after) AS rows_before,
    count(*) FILTER (is_after) AS rows_after,
    count(DISTINCT user_id) FILTER (is_after) AS users_after
FROM (
    SELECT *, false AS is_after FROM core_rows
    UNION ALL BY NAME
    SELECT *, true AS is_after FROM core_rows_after_erasure
)
GROUP BY ALL
