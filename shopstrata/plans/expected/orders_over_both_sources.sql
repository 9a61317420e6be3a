WITH
order_log AS (FROM bronze_order_events UNION ALL BY NAME FROM valid_order_messages)
SELECT * EXCLUDE (ordered_at) FROM known_orders
