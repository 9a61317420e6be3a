WITH
sightings AS (
    SELECT 'clicks' AS feed, 'topic' AS side, * FROM valid_click_messages
    UNION ALL BY NAME
    SELECT 'clicks' AS feed, 'bronze' AS side, * FROM bronze_clickstream WHERE user_id IS NOT NULL
    UNION ALL BY NAME
    SELECT 'orders' AS feed, 'topic' AS side, * FROM valid_order_messages
    UNION ALL BY NAME
    SELECT 'orders' AS feed, 'bronze' AS side, * FROM bronze_order_events WHERE order_id IS NOT NULL
)
SELECT feed, day,
    count(*) FILTER (sides = ['bronze', 'topic']) AS in_both,
    count(*) FILTER (sides = ['topic']) AS only_in_topic,
    count(*) FILTER (sides = ['bronze']) AS only_in_bronze
FROM (
    SELECT * EXCLUDE (side, snapshot_id, event_time), event_time::DATE AS day,
        list(DISTINCT side ORDER BY side) AS sides
    FROM sightings
    GROUP BY ALL
)
GROUP BY ALL
