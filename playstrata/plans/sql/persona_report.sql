SELECT
    'sizes' AS section, persona, '' AS game_name,
    unnest([
        {'metric': 'users', 'figure': users::DOUBLE},
        {'metric': 'pct', 'figure': pct::DOUBLE}
    ], recursive := true)
FROM ({persona_sizes})
UNION ALL
SELECT
    'medians' AS section, persona, '' AS game_name,
    unnest([
        {'metric': 'total_play_hours', 'figure': total_play_hours::DOUBLE},
        {'metric': 'average_play_hours', 'figure': average_play_hours::DOUBLE},
        {'metric': 'max_play_hours', 'figure': max_play_hours::DOUBLE},
        {'metric': 'unique_games_played', 'figure': unique_games_played::DOUBLE},
        {'metric': 'games_purchased', 'figure': games_purchased::DOUBLE},
        {'metric': 'play_to_purchase_ratio', 'figure': play_to_purchase_ratio::DOUBLE}
    ], recursive := true)
FROM ({persona_medians})
UNION ALL
SELECT
    'top_games' AS section, persona, game_name,
    unnest([
        {'metric': 'rank', 'figure': rank::DOUBLE},
        {'metric': 'median_hours', 'figure': median_hours::DOUBLE},
        {'metric': 'player_count', 'figure': player_count::DOUBLE}
    ], recursive := true)
FROM ({persona_top_games})
