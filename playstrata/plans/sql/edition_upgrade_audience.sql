SELECT
    user_id, persona_id, (SELECT max(year) FROM editions) AS newest_year,
    max(year) AS last_year_played, count(DISTINCT year) AS editions_played,
    sum(hours) AS edition_hours
FROM editions
JOIN labelled USING (user_id)
ANTI JOIN (FROM editions WHERE year = (SELECT max(year) FROM editions)) USING (user_id)
WHERE behavior = 'play'
GROUP BY user_id, persona_id
