SELECT * FROM topics_to_gold WHERE user_id IS NOT NULL
