SELECT id AS user_id, * EXCLUDE (id) FROM player_measures
