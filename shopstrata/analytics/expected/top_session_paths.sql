SELECT row_number() OVER (ORDER BY sessions DESC, page_1, page_2, page_3)::INTEGER AS place, *
FROM (
    SELECT page_1, page_2, page_3, count(DISTINCT session_id) AS sessions, count(*) AS occurrences
    FROM (
        SELECT session_id, page AS page_1,
            lead(page) OVER w AS page_2, lead(page, 2) OVER w AS page_3
        FROM page_steps
        WHERE page IS DISTINCT FROM from_page
        WINDOW w AS (PARTITION BY session_id ORDER BY event_time, page)
    )
    WHERE page_3 IS NOT NULL
    GROUP BY ALL
)
QUALIFY place <= 50
