WITH
distinct_clicks AS (FROM stream_click_dedup)
SELECT
    user_id,
    visit_start,
    max(event_time) AS visit_end,
    count(*) AS click_count,
    count(*) FILTER (event_type = 'checkout') AS checkouts
FROM sessionize_by_inactivity
GROUP BY ALL
