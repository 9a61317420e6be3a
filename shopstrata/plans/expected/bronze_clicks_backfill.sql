WITH
before AS (SELECT user_id, event_time::DATE AS day FROM bronze_clickstream),
replay AS (SELECT user_id, event_time::DATE AS day FROM valid_click_messages),
after AS (
    SELECT * FROM before WHERE (day BETWEEN '2026-05-10' AND '2026-05-12') IS NOT TRUE
    UNION ALL
    SELECT * FROM replay WHERE day BETWEEN '2026-05-10' AND '2026-05-12'
)
SELECT
    day,
    count(*) FILTER (NOT is_after) AS rows_before,
    count(*) FILTER (is_after) AS rows_after,
    count(DISTINCT user_id) FILTER (is_after) AS users_after,
    (day BETWEEN '2026-05-10' AND '2026-05-12') IS TRUE AS replaced
FROM (SELECT *, false AS is_after FROM before UNION ALL SELECT *, true FROM after)
GROUP BY day
