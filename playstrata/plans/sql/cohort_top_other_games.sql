SELECT
    row_number() OVER (ORDER BY median_hours DESC, game_name)::INT AS rank,
    game_name, median_hours, player_count
FROM title_stats WHERE persona_id = 2 AND NOT is_franchise AND player_count >= 3 QUALIFY rank <= 10
