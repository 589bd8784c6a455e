SELECT user_id, game_name, hours FROM labelled_plays WHERE persona_id = 2
