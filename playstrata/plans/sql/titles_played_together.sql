WITH audiences AS (
    SELECT id, game_name, count(*) OVER (PARTITION BY game_name) AS size FROM player_title_hours
),
pairs AS (
    SELECT a.game_name, b.game_name AS other_title, a.size + b.size AS sizes, count(*) AS shared_players
    FROM audiences a JOIN audiences b ON a.id = b.id AND a.game_name <> b.game_name
    GROUP BY ALL
)
SELECT
    game_name,
    row_number() OVER (PARTITION BY game_name ORDER BY shared_players DESC, other_title)::INT AS rank,
    other_title, shared_players, shared_players / (sizes - shared_players) AS overlap
FROM pairs WHERE shared_players >= 3 QUALIFY rank <= 10
