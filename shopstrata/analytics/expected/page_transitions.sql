SELECT
    from_page,
    page AS to_page,
    count(*) AS moves,
    count(DISTINCT session_id) AS sessions,
    count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS move_share,
    avg(epoch_us(event_time) - epoch_us(from_time)) / 1e6 AS mean_seconds
FROM page_steps
WHERE from_page IS NOT NULL
GROUP BY from_page, page
