-- Measures and hours per title, from the log rows in {subject}_rows.
{subject}_measures AS (
    SELECT
        id,
        sum(hours) FILTER (behavior = 'play') AS total_play_hours,
        avg(hours) FILTER (behavior = 'play') AS average_play_hours,
        max(hours) FILTER (behavior = 'play') AS max_play_hours,
        count(*) FILTER (behavior = 'play') AS unique_games_played,
        count(DISTINCT game_name) FILTER (behavior = 'purchase') AS games_purchased,
        unique_games_played / greatest(games_purchased, 1) AS play_to_purchase_ratio
    FROM {subject}_rows WHERE id IS NOT NULL GROUP BY id HAVING unique_games_played > 0
),
{subject}_title_hours AS (
    SELECT id, game_name, sum(hours) AS hours
    FROM {subject}_rows
    WHERE behavior = 'play' AND id IS NOT NULL AND game_name IS NOT NULL
    GROUP BY ALL
)
