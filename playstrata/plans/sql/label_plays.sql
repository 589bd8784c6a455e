SELECT user_id, game_name, hours, persona_id, persona FROM plays LEFT JOIN labelled USING (user_id)
