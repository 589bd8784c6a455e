WITH bought AS (
    SELECT user_id, game_name FROM log WHERE behavior = 'purchase' AND game_name IS NOT NULL
),
newly_bought AS (
    SELECT user_id, game_name FROM records WHERE behavior = 'purchase' AND game_name IS NOT NULL
    EXCEPT FROM bought
),
newly_started AS (
    (FROM bought INTERSECT SELECT user_id, game_name FROM records WHERE behavior = 'play' AND hours > 0)
    EXCEPT SELECT user_id, game_name FROM plays WHERE hours > 0
),
happened AS (
    SELECT user_id, 'play_hours' AS outcome, hours AS amount FROM records WHERE behavior = 'play'
    UNION ALL SELECT user_id, 'new_purchases', 1 FROM newly_bought
    UNION ALL SELECT user_id, 'backlog_started', 1 FROM newly_started
),
per_player AS (
    SELECT user_id, persona_id, outcome, coalesce(sum(amount), 0) AS amount
    FROM (
        SELECT user_id, persona_id, unnest(['play_hours', 'new_purchases', 'backlog_started']) AS outcome
        FROM labelled
    )
    LEFT JOIN happened USING (user_id, outcome)
    GROUP BY user_id, persona_id, outcome
),
overall AS (
    SELECT
        outcome, avg(amount) AS overall_mean,
        CASE WHEN min(amount) < max(amount) THEN var_pop(predicted) / var_pop(amount) END AS explained
    FROM (SELECT *, avg(amount) OVER (PARTITION BY persona_id, outcome) AS predicted FROM per_player)
    GROUP BY outcome
)
SELECT
    persona_id, outcome, count(*) AS players, count(*) FILTER (amount > 0) AS responders,
    avg(amount) AS mean_outcome, avg(amount) / nullif(overall_mean, 0) AS lift, explained
FROM per_player JOIN overall USING (outcome)
GROUP BY persona_id, outcome, overall_mean, explained
