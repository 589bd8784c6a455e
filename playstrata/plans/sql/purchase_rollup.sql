SELECT user_id, count(DISTINCT game_name) AS games_purchased
FROM log WHERE behavior = 'purchase' AND user_id IS NOT NULL AND game_name IS NOT NULL
GROUP BY user_id
