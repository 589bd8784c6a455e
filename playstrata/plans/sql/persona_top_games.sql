SELECT
    persona_id,
    row_number() OVER (PARTITION BY persona_id ORDER BY median_hours DESC, game_name)::INT AS rank,
    persona, game_name, median_hours, player_count
FROM title_stats WHERE player_count >= 10 QUALIFY rank <= 8
