SELECT *, count(*) AS n_records
FROM (
    SELECT 'event_type' AS column_name, event_type AS bad_value FROM bronze_clickstream
    WHERE event_type NOT IN ('page_view', 'add_to_cart', 'checkout', 'search', 'product_click')
    UNION ALL
    SELECT 'status', status FROM ranked_events WHERE status_rank = 6
    UNION ALL
    SELECT 'current_status', current_status FROM order_states
    WHERE current_status NOT IN ('placed', 'paid', 'shipped', 'delivered', 'cancelled')
)
GROUP BY ALL
