SELECT id AS user_id, unique_games_played, games_purchased, play_to_purchase_ratio
FROM player_measures
