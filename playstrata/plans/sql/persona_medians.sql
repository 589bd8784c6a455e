SELECT
    persona_id, persona,
    round_even(median(total_play_hours) * 10, 0) / 10 AS total_play_hours,
    round_even(median(average_play_hours) * 10, 0) / 10 AS average_play_hours,
    round_even(median(max_play_hours) * 10, 0) / 10 AS max_play_hours,
    round_even(median(unique_games_played) * 10, 0) / 10 AS unique_games_played,
    round_even(median(games_purchased) * 10, 0) / 10 AS games_purchased,
    round_even(median(play_to_purchase_ratio) * 10, 0) / 10 AS play_to_purchase_ratio
FROM labelled GROUP BY ALL
