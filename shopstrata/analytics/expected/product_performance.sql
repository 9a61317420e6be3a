SELECT
    sku,
    count(*) FILTER (event_type = 'product_click') AS views,
    count(*) FILTER (event_type = 'add_to_cart') AS cart_adds,
    count(DISTINCT order_id) AS order_count,
    count(order_id) AS units,
    coalesce(sum(share), 0) AS revenue
FROM (
    SELECT sku, event_type FROM product_clicks WHERE event_type IN ('product_click', 'add_to_cart')
    UNION ALL BY NAME
    SELECT unnest(items) AS sku, order_id, amount / nullif(list_count(items), 0) AS share
    FROM known_orders
)
WHERE sku IS NOT NULL
GROUP BY sku
