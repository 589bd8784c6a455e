SELECT
    id AS user_id, total_play_hours, unique_games_played, games_purchased,
    merged_current.persona_id, player_current.persona_id AS first_persona_id
FROM merged_measures JOIN merged_current USING (id) LEFT JOIN player_current USING (id)
