SELECT
    user_id,
    exact::DOUBLE AS revenue,
    rank() OVER down AS revenue_rank,
    cume_dist() OVER down AS user_share,
    (sum(exact) OVER down)::DOUBLE / nullif(sum(exact) OVER (), 0)::DOUBLE AS revenue_share
FROM (
    SELECT user_id, sum(coalesce(amount, 0)::DECIMAL(18, 2)) AS exact
    FROM known_orders WHERE user_id IS NOT NULL GROUP BY ALL
)
WINDOW down AS (ORDER BY exact DESC)
