SELECT user_id, game_name, behavior, value FROM activity_log
