SELECT
    game_name, place::INT AS model_rank, rank AS log_rank, coalesce(total_hours, 0) AS total_hours,
    CASE WHEN place IS NULL THEN 'new' WHEN rank <= 20 THEN 'kept' ELSE 'dropped' END AS status
FROM current_titles FULL JOIN title_ranks USING (game_name)
WHERE place IS NOT NULL OR rank <= 20
