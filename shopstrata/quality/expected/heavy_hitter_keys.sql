SELECT column_name, hot_value, count(*) AS estimated_rows,
    (SELECT count(*) FROM bronze_clickstream) AS total_rows
FROM (UNPIVOT bronze_clickstream ON user_id, session_id, page INTO NAME column_name VALUE hot_value)
GROUP BY column_name, hot_value
HAVING estimated_rows * 100 >= (SELECT count(*) FROM bronze_clickstream)
