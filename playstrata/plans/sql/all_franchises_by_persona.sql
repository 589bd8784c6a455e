WITH tracked AS (
    SELECT franchise, game_name FROM title_ranks JOIN franchises ON regexp_matches(game_name, title_pattern)
),
per_fan AS (
    SELECT franchise, persona_id, user_id, sum(hours) AS fan_hours, count(DISTINCT game_name) AS titles
    FROM labelled_plays JOIN tracked USING (game_name) GROUP BY ALL
)
SELECT
    franchise, persona_id, count(*) AS fans,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY franchise) AS pct_of_fans,
    sum(fan_hours) AS hours, 100 * hours / nullif(any_value(all_hours), 0) AS pct_of_persona_hours,
    median(fan_hours) AS median_fan_hours, avg(titles) AS mean_editions
FROM per_fan
JOIN (SELECT persona_id, sum(hours) AS all_hours FROM labelled_plays GROUP BY ALL) USING (persona_id)
GROUP BY franchise, persona_id
