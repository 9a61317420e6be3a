SELECT 'bronze.clickstream_events' AS table_name, * FROM click_log
UNION ALL BY NAME
SELECT 'bronze.order_events' AS table_name, * FROM order_log
UNION ALL BY NAME
SELECT 'silver.clickstream_events' AS table_name, * FROM distinct_clicks
UNION ALL BY NAME
SELECT 'silver.order_events' AS table_name, * FROM order_states
UNION ALL BY NAME
SELECT 'gold.user_summary' AS table_name, * FROM user_totals
