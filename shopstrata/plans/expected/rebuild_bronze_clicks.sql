SELECT * FROM valid_click_messages
