SELECT *, 'sku-' || regexp_extract(page, '\d+') AS sku
FROM distinct_clicks
WHERE regexp_full_match(page, '(?s)/product/[0-9]+(\?.*)?')
