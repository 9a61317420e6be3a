SELECT * EXCLUDE (snapshot_id), count(*) OVER () AS total_rows
FROM bronze_order_events
ORDER BY event_time DESC NULLS LAST, order_id NULLS FIRST, user_id NULLS FIRST, status NULLS FIRST,
    amount NULLS FIRST, [coalesce('1' || item, '0') FOR item IN items] NULLS FIRST,
    "timestamp" NULLS FIRST
LIMIT 20
