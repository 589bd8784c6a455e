SELECT
    user_id, count(*) AS log_rows,
    count(DISTINCT game_name) FILTER (behavior = 'purchase') AS games_purchased,
    count(*) FILTER (behavior IS DISTINCT FROM 'purchase') AS ignored_rows
FROM log ANTI JOIN plays USING (user_id)
WHERE user_id IS NOT NULL GROUP BY user_id
