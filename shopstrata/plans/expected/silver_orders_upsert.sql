SELECT new.*,
    CASE
        WHEN old.order_id IS NULL THEN 'inserted'
        WHEN old IS NOT DISTINCT FROM new THEN 'unchanged'
        ELSE 'updated'
    END AS change
FROM orders_over_both_sources AS new
LEFT JOIN order_states AS old ON old.order_id = new.order_id
