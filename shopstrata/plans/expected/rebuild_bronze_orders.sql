SELECT * FROM valid_order_messages
