WITH played AS (SELECT DISTINCT user_id, year FROM editions WHERE behavior = 'play')
SELECT
    persona_id, year AS edition_year, count(*) AS players,
    count(*) FILTER (is_first) AS first_timers, count(*) FILTER (plays_next) AS retained,
    100 * retained / players AS retained_pct
FROM (
    SELECT
        *,
        NOT EXISTS (FROM played o WHERE o.user_id = p.user_id AND o.year < p.year) AS is_first,
        EXISTS (FROM played o WHERE o.user_id = p.user_id AND o.year = p.year + 1) AS plays_next
    FROM played p
)
JOIN labelled USING (user_id)
GROUP BY persona_id, year
