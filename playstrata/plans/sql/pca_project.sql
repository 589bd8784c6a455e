SELECT user_id, (generate_subscripts(point, 1) - 1)::INT AS component, unnest(point) AS coordinate
FROM labelled
