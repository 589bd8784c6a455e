SELECT
    if(behavior IN ('play', 'purchase'), behavior, 'other') AS row_class,
    count(*) AS log_rows,
    count(*) FILTER (user_id IS NULL) AS null_users,
    count(*) FILTER (game_name IS NULL) AS null_titles,
    count(*) FILTER (number IS NULL) AS junk_values,
    count(*) FILTER (number < 0) AS negative_values,
    count(*) - count(DISTINCT (user_id, game_name, behavior, value, extra)) AS repeated_rows
FROM log GROUP BY row_class
