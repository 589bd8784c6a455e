SELECT
    user_id, persona_id, game_name AS anchor_title, hours AS anchor_hours,
    CASE WHEN total_play_hours > 0 THEN 100 * hours / total_play_hours END AS anchor_pct
FROM labelled JOIN player_title_hours ON id = user_id
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY hours DESC, game_name) = 1
