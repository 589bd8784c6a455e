SELECT
    id AS user_id, total_play_hours, average_play_hours, max_play_hours,
    unique_games_played, games_purchased, play_to_purchase_ratio,
    coalesce(sum(hours) FILTER (rank = 1), 0) AS game_00,
    coalesce(sum(hours) FILTER (rank = 2), 0) AS game_01,
    coalesce(sum(hours) FILTER (rank = 3), 0) AS game_02,
    coalesce(sum(hours) FILTER (rank = 4), 0) AS game_03,
    coalesce(sum(hours) FILTER (rank = 5), 0) AS game_04,
    coalesce(sum(hours) FILTER (rank = 6), 0) AS game_05,
    coalesce(sum(hours) FILTER (rank = 7), 0) AS game_06,
    coalesce(sum(hours) FILTER (rank = 8), 0) AS game_07,
    coalesce(sum(hours) FILTER (rank = 9), 0) AS game_08,
    coalesce(sum(hours) FILTER (rank = 10), 0) AS game_09,
    coalesce(sum(hours) FILTER (rank = 11), 0) AS game_10,
    coalesce(sum(hours) FILTER (rank = 12), 0) AS game_11,
    coalesce(sum(hours) FILTER (rank = 13), 0) AS game_12,
    coalesce(sum(hours) FILTER (rank = 14), 0) AS game_13,
    coalesce(sum(hours) FILTER (rank = 15), 0) AS game_14,
    coalesce(sum(hours) FILTER (rank = 16), 0) AS game_15,
    coalesce(sum(hours) FILTER (rank = 17), 0) AS game_16,
    coalesce(sum(hours) FILTER (rank = 18), 0) AS game_17,
    coalesce(sum(hours) FILTER (rank = 19), 0) AS game_18,
    coalesce(sum(hours) FILTER (rank = 20), 0) AS game_19
FROM player_measures
LEFT JOIN player_title_hours USING (id)
LEFT JOIN title_ranks USING (game_name)
GROUP BY ALL
