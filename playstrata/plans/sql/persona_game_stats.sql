SELECT persona_id, game_name, median_hours, player_count FROM title_stats WHERE player_count >= 10
