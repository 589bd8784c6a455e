SELECT
    user_id, total_play_hours, average_play_hours, max_play_hours,
    unique_games_played, games_purchased, play_to_purchase_ratio, persona_id, persona
FROM labelled
