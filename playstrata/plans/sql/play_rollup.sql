SELECT id AS user_id, total_play_hours, average_play_hours, max_play_hours, unique_games_played
FROM player_measures
