SELECT
    persona_id, persona, count(*) AS users, 100 * users / (SELECT count(*) FROM labelled) AS pct,
    row_number() OVER (ORDER BY count(*) DESC, persona_id)::INT AS rank
FROM labelled GROUP BY persona_id, persona
