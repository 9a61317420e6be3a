SELECT page, sum(1 / n) AS credited_orders, sum(coalesce(amount, 0) / n) AS credited_revenue
FROM (
    SELECT page, amount, count(*) OVER (PARTITION BY order_id) AS n
    FROM known_orders AS o
    LEFT JOIN (FROM distinct_clicks WHERE event_type = 'product_click' AND page IS NOT NULL) AS c
        ON c.user_id = o.user_id
        AND event_time BETWEEN ordered_at - INTERVAL 24 HOURS AND ordered_at
)
GROUP BY page
