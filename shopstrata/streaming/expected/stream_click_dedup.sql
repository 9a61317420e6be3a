SELECT DISTINCT * FROM valid_click_messages
