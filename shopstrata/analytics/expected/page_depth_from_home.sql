WITH RECURSIVE
edges AS (SELECT DISTINCT from_page, page AS to_page FROM page_steps),
reached(page, depth, via_page) USING KEY (page) AS (
    SELECT '/home', 0, NULL::VARCHAR
    UNION ALL
    SELECT to_page, min(depth) + 1, min(from_page)
    FROM reached JOIN edges ON from_page = page
    WHERE to_page NOT IN (SELECT page FROM recurring.reached)
    GROUP BY to_page
)
SELECT page, depth, via_page
FROM (SELECT DISTINCT to_page AS page FROM edges) LEFT JOIN reached USING (page)
