WITH owned AS (
    SELECT DISTINCT user_id, game_name FROM log
    WHERE behavior = 'purchase' AND user_id IS NOT NULL AND game_name IS NOT NULL
),
backlog AS (
    SELECT
        user_id, count(*) AS backlog_titles,
        first(game_name ORDER BY coalesce(total_hours, 0) DESC, game_name) AS top_backlog_title
    FROM (FROM owned EXCEPT SELECT user_id, game_name FROM plays WHERE hours > 0)
    LEFT JOIN title_ranks USING (game_name)
    GROUP BY user_id
)
SELECT user_id, persona_id, library AS games_purchased, backlog_titles, top_backlog_title
FROM backlog
JOIN (SELECT user_id, count(*) AS library FROM owned GROUP BY ALL) USING (user_id)
LEFT JOIN labelled USING (user_id)
