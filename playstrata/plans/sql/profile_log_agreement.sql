SELECT
    own.persona_id AS profile_persona_id, coalesce(player.persona_id, -1) AS log_persona_id,
    count(*) AS profiles, count(DISTINCT stored.user_id) AS users,
    avg(abs(given.total_play_hours - player.total_play_hours)) AS mean_hours_gap
FROM player_profiles stored
JOIN profile_current own ON own.id = stored.profile_id
JOIN profile_measures given ON given.id = stored.profile_id
LEFT JOIN labelled player ON player.user_id = stored.user_id
GROUP BY ALL
