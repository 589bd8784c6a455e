SELECT
    log_date,
    row_number() OVER (PARTITION BY log_date ORDER BY sum(hours) DESC, game_name)::INT AS rank,
    game_name, sum(hours) AS total_hours, count(*) AS plays,
    game_name IN (SELECT game_name FROM current_titles) AS in_model
FROM records WHERE behavior = 'play' AND game_name IS NOT NULL
GROUP BY log_date, game_name QUALIFY rank <= 20
