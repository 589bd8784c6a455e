WITH labels AS (
    SELECT user_id, NULL::DATE AS day, persona_id FROM labelled
    UNION ALL
    SELECT id.user_id, id.day, persona_id FROM daily_current
),
changes AS (
    SELECT * FROM labels
    QUALIFY persona_id IS DISTINCT FROM
        lag(persona_id) OVER (PARTITION BY user_id ORDER BY day NULLS FIRST)
)
SELECT
    user_id, (row_number() OVER timeline)::INT AS spell, persona_id,
    day AS valid_from, lead(day) OVER timeline AS valid_to
FROM changes
WINDOW timeline AS (PARTITION BY user_id ORDER BY day NULLS FIRST)
