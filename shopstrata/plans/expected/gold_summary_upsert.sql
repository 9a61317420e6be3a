SELECT *,
    total_clicks - (SELECT count(*) FROM distinct_clicks WHERE user_id = new.user_id)
        AS clicks_added,
    total_orders - (SELECT count(*) FROM known_orders WHERE user_id = new.user_id) AS orders_added
FROM totals_over_both_sources AS new
