SELECT
    old.persona_id AS previous_persona_id, new.persona_id AS current_persona_id, count(*) AS players,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY old.persona_id) AS pct_of_previous,
    sum(total_play_hours) AS total_hours
FROM labelled new JOIN player_labels old ON old.id = new.user_id AND old.model_name = 'previous'
GROUP BY old.persona_id, new.persona_id
