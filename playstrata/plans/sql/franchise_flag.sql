SELECT user_id, game_name, hours, is_franchise FROM plays
