WITH
lines AS (SELECT order_id, unnest(list_distinct(items)) AS sku FROM known_orders),
conditions AS (
    SELECT *, count(*) OVER (PARTITION BY if_sku_1, if_sku_2) AS given
    FROM (
        SELECT a.order_id, a.sku AS if_sku_1, nullif(b.sku, a.sku) AS if_sku_2
        FROM lines AS a JOIN lines AS b ON a.order_id = b.order_id AND a.sku <= b.sku
    )
)
SELECT if_sku_1, if_sku_2, sku AS consequent,
    count(*) AS baskets,
    baskets / given AS confidence,
    confidence * (SELECT count(DISTINCT order_id) FROM lines) / anyway AS lift
FROM conditions
JOIN (SELECT *, count(*) OVER (PARTITION BY sku) AS anyway FROM lines) USING (order_id)
WHERE sku <> if_sku_1 AND sku IS DISTINCT FROM if_sku_2
GROUP BY if_sku_1, if_sku_2, sku, given, anyway
HAVING baskets >= 3
