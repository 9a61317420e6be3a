-- The rows of sku_demand_forecast without their learned forecast.
WITH
demand AS (
    SELECT sku, event_time::DATE AS day, count(DISTINCT order_id) AS actual
    FROM bronze_order_events, unnest(items) AS lines(sku)
    WHERE status = 'placed' AND order_id IS NOT NULL AND sku IS NOT NULL
    GROUP BY ALL
)
SELECT sku, day, coalesce(actual, 0) AS actual
FROM (
    SELECT sku, DATE '2026-04-27' + unnest(range(14))::INTEGER AS day
    FROM (SELECT DISTINCT sku FROM demand WHERE day < '2026-04-27')
)
LEFT JOIN demand USING (sku, day)
