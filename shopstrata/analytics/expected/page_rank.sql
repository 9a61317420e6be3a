WITH RECURSIVE
nodes AS (
    SELECT page, count(from_page) AS moves_in, count(*) OVER () AS n FROM page_steps GROUP BY page
),
shares AS (FROM page_transitions),
scores AS (
    SELECT 0 AS step, page, 1 / n AS score, moves_in FROM nodes
    UNION ALL
    SELECT
        step + 1,
        page,
        0.15 / n + 0.85 * (coalesce(received, 0) + (
            SELECT coalesce(sum(score), 0) FROM scores ANTI JOIN shares ON from_page = page
        ) / n),
        nodes.moves_in
    FROM scores
    JOIN nodes USING (page)
    LEFT JOIN (
        SELECT to_page AS page, sum(score * move_share) AS received
        FROM scores JOIN shares ON from_page = scores.page GROUP BY to_page
    ) USING (page)
    WHERE step < 20
)
SELECT page, score, moves_in FROM scores WHERE step = 20
