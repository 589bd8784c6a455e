SELECT user_id, game_name, hours, persona_id, total_play_hours, games_purchased
FROM plays LEFT JOIN labelled USING (user_id) WHERE is_franchise
