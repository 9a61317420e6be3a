WITH
audiences AS (
    SELECT *, count(*) OVER (PARTITION BY sku) AS size
    FROM (SELECT DISTINCT sku, user_id FROM product_clicks WHERE user_id IS NOT NULL)
    QUALIFY size >= 5
)
SELECT a.sku AS sku_a, b.sku AS sku_b,
    count(*) AS shared_users,
    shared_users / (a.size + b.size - shared_users) AS similarity
FROM audiences AS a JOIN audiences AS b ON a.user_id = b.user_id AND a.sku < b.sku
GROUP BY a.sku, b.sku, a.size, b.size
HAVING 5 * shared_users >= a.size + b.size - shared_users
