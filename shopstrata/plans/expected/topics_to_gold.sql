WITH
order_log AS (FROM valid_order_messages),
distinct_clicks AS (SELECT DISTINCT * FROM valid_click_messages)
SELECT * FROM user_totals
