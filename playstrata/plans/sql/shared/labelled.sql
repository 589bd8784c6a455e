-- The log's players and plays under the current model.
catalogue AS (SELECT persona_code::INT AS persona_id, persona, marketing_action FROM personas),
labelled AS (
    SELECT id AS user_id, * EXCLUDE (id)
    FROM player_measures JOIN player_current USING (id) LEFT JOIN catalogue USING (persona_id)
),
labelled_plays AS (SELECT plays.*, persona_id, persona FROM plays JOIN labelled USING (user_id)),
title_stats AS (
    SELECT
        persona_id, persona, game_name, is_franchise,
        median(hours) AS median_hours, count(*) AS player_count
    FROM labelled_plays WHERE game_name IS NOT NULL GROUP BY ALL
),
fans AS (
    SELECT user_id, persona_id, persona, sum(hours) AS hours, count(DISTINCT game_name) AS editions
    FROM labelled_plays WHERE is_franchise GROUP BY ALL
)
