SELECT user_id, game_name, behavior, hours FROM log
