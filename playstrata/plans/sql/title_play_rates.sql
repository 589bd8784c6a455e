SELECT
    game_name,
    count(*) FILTER (behavior = 'play') AS plays,
    coalesce(sum(hours) FILTER (behavior = 'play'), 0) AS total_hours,
    count(DISTINCT user_id) FILTER (behavior = 'purchase') AS buyers,
    count(DISTINCT user_id) FILTER (behavior = 'play') AS players,
    count(DISTINCT user_id) FILTER (behavior = 'purchase' AND is_started) AS playing_buyers,
    playing_buyers / nullif(buyers, 0) AS play_rate
FROM log
LEFT JOIN (SELECT DISTINCT user_id, game_name, true AS is_started FROM plays WHERE hours > 0)
    USING (user_id, game_name)
WHERE behavior IN ('play', 'purchase') AND game_name IS NOT NULL
GROUP BY game_name
