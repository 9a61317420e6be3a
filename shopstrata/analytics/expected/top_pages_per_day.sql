SELECT
    event_time::DATE AS day,
    row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, page)::INTEGER AS place,
    page,
    count(*) AS click_count,
    count(DISTINCT user_id) AS users,
    count(*) / sum(count(*)) OVER (PARTITION BY day) AS click_share
FROM distinct_clicks
WHERE page IS NOT NULL AND event_time IS NOT NULL
GROUP BY day, page
QUALIFY place <= 10
