SELECT
    url_decode(replace(sent, '+', ' ')) AS term,
    count(*) AS searches,
    count(DISTINCT session_id) AS sessions,
    count(*) FILTER (next_type = 'product_click') AS product_clicks,
    count(*) FILTER (next_time IS NULL) AS exits,
    product_clicks / searches AS click_through_rate
FROM (
    SELECT *,
        regexp_extract(page, '^/search\?(?:[^#]*?&)??q=([^&#]+)', 1) AS sent,
        lead(event_type) OVER w AS next_type,
        lead(event_time) OVER w AS next_time
    FROM distinct_clicks
    WHERE session_id IS NOT NULL AND event_time IS NOT NULL
    WINDOW w AS (
        PARTITION BY session_id ORDER BY event_time, page NULLS FIRST, event_type NULLS FIRST
    )
)
WHERE event_type = 'search' AND sent <> ''
GROUP BY term
