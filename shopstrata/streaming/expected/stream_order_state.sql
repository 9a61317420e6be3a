WITH
order_log AS (FROM valid_order_messages)
SELECT * FROM order_states
