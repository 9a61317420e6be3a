SELECT
    time_bucket(INTERVAL 15 MINUTES, event_time) - to_minutes(back) AS window_start,
    window_start + INTERVAL 1 HOUR AS window_end,
    event_type,
    count(*) AS click_count,
    count(DISTINCT user_id) AS users
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM stream_click_dedup)
WHERE event_time IS NOT NULL
GROUP BY window_start, event_type
