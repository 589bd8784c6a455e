WITH chart AS (
    SELECT
        game_name, count(DISTINCT user_id) AS peer_players,
        row_number() OVER (ORDER BY count(DISTINCT user_id) DESC, game_name) AS place
    FROM labelled_plays WHERE persona_id = 3 AND game_name IS NOT NULL GROUP BY game_name
),
held AS (SELECT DISTINCT user_id, game_name FROM log WHERE behavior IN ('play', 'purchase')),
-- Somebody who holds n titles lacks at least three of the first n + 3.
considered AS (
    SELECT user_id, unnest(generate_series(1, count(*) + 3)) AS place
    FROM held JOIN labelled USING (user_id) WHERE persona_id = 3 GROUP BY user_id
)
SELECT
    user_id, row_number() OVER (PARTITION BY user_id ORDER BY place)::INT AS rank,
    game_name, peer_players
FROM considered JOIN chart USING (place) ANTI JOIN held USING (user_id, game_name)
QUALIFY rank <= 3
