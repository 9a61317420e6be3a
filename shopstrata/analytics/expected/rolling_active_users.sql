WITH
active AS (
    SELECT user_id, day, day = min(day) OVER (PARTITION BY user_id) AS is_first
    FROM (SELECT DISTINCT user_id, event_time::DATE AS day FROM bronze_clickstream)
    WHERE user_id IS NOT NULL AND day IS NOT NULL
)
SELECT
    d.day,
    count(*) FILTER (a.day = d.day) AS users_1d,
    count(DISTINCT user_id) FILTER (a.day > d.day - 7) AS users_7d,
    count(DISTINCT user_id) AS users_28d,
    count(*) FILTER (a.day = d.day AND is_first) AS new_users
FROM (SELECT DISTINCT day FROM active) AS d
JOIN active AS a ON a.day BETWEEN d.day - 27 AND d.day
GROUP BY d.day
