SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY last_order_at) - 1) // count(*) OVER ())::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INT AS monetary_score
FROM (
    SELECT user_id, max(ordered_at) AS last_order_at, count(*) AS order_count,
        sum(coalesce(amount, 0)::DECIMAL(18, 2))::DOUBLE AS revenue
    FROM known_orders
    WHERE user_id IS NOT NULL AND ordered_at IS NOT NULL
    GROUP BY ALL
)
