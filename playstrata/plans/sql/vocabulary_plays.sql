SELECT user_id, game_name, hours FROM plays SEMI JOIN current_titles USING (game_name)
