WITH RECURSIVE
nodes AS (SELECT page, count(*) AS click_count FROM page_steps GROUP BY page),
edges AS (FROM page_transitions),
chances AS (
    SELECT 0 AS step, *, (page = '/checkout')::DOUBLE AS probability FROM nodes
    UNION ALL
    SELECT step + 1, page, click_count, if(page = '/checkout', 1, coalesce(onward, 0) / click_count)
    FROM chances
    LEFT JOIN (
        SELECT from_page AS page, sum(moves * probability) AS onward
        FROM chances JOIN edges ON to_page = chances.page GROUP BY from_page
    ) USING (page)
    WHERE step < 10
)
SELECT page, click_count, probability FROM chances WHERE step = 10
