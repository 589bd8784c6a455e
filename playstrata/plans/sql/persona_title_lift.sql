WITH audiences AS (
    SELECT persona_id, game_name, count(DISTINCT user_id) AS persona_players
    FROM labelled_plays GROUP BY ALL
)
SELECT
    persona_id, game_name, persona_players, all_players,
    (persona_players / size) / (all_players / (SELECT count(*) FROM labelled)) AS lift
FROM audiences
JOIN (SELECT game_name, count(DISTINCT user_id) AS all_players FROM plays GROUP BY ALL) USING (game_name)
JOIN (SELECT persona_id, count(*) AS size FROM labelled GROUP BY ALL) USING (persona_id)
WHERE persona_players >= 10
