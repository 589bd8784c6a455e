WITH by_feature AS (
    SELECT list_transform(lambdas, lambda _, i: list_transform(components, lambda c: c[i])) AS loadings
    FROM models WHERE model_name = 'current'
),
measured AS (
    SELECT
        persona_id, user_id, list_min(distances) AS squared_distance,
        pow(list_distance(zs, list_transform(loadings, lambda w: list_dot_product(w, point))), 2)
            AS residual,
        squared_distance + residual AS misfit
    FROM labelled, by_feature
)
SELECT
    persona_id,
    row_number() OVER (PARTITION BY persona_id ORDER BY misfit DESC, user_id)::INT AS rank,
    user_id, squared_distance, residual, misfit
FROM measured QUALIFY rank <= 100
