WITH
tables AS (
    SELECT 'bronze.clickstream_events' AS table_name,
        array(SELECT user_id FROM bronze_clickstream) AS ids
    UNION ALL SELECT 'bronze.order_events', array(SELECT user_id FROM bronze_order_events)
    UNION ALL SELECT 'silver.clickstream_events', array(SELECT user_id FROM distinct_clicks)
    UNION ALL SELECT 'silver.order_events', array(SELECT user_id FROM order_states)
    UNION ALL SELECT 'gold.user_summary', array(SELECT user_id FROM user_totals)
)
SELECT
    table_name,
    len(ids) AS row_count,
    len(list_distinct(ids)) AS users,
    len(ids) - list_count(ids) AS rows_without_user
FROM tables
