WITH usable AS (
    SELECT * FROM saved_models
    WHERE kind = 'segmentation'
        AND len(top_games) > 0 AND len(components) > 0 AND len(centroids) > 0
        AND len(lambdas) = 6 + len(top_games)
        AND len(means) = len(lambdas) AND len(scales) = len(lambdas) AND list_min(scales) > 0
        AND list_bool_and(list_transform(components, lambda c: len(c) = len(lambdas)))
        AND list_bool_and(list_transform(centroids, lambda c: len(c) = len(components)))
        AND len(cluster_personas) = len(centroids)
),
lists AS (
    SELECT model_name, parameter, generate_subscripts(entries, 1) AS place, unnest(entries) AS entry
    FROM (
        UNPIVOT (
            SELECT
                model_name, components, centroids,
                list_transform(lambdas, lambda x: [x]) AS lambdas,
                list_transform(means, lambda x: [x]) AS means,
                list_transform(scales, lambda x: [x]) AS scales,
                list_transform(cluster_personas, lambda x: [x::DOUBLE]) AS cluster_personas
            FROM usable
        )
        ON COLUMNS(* EXCLUDE (model_name)) INTO NAME parameter VALUE entries
    )
)
SELECT
    model_name, parameter, (place - 1)::INT AS outer_index,
    (generate_subscripts(entry, 1) - 1)::INT AS inner_index,
    NULL::VARCHAR AS game_name, unnest(entry) AS amount
FROM lists
UNION ALL
SELECT model_name, 'top_games', (generate_subscripts(top_games, 1) - 1)::INT, 0, unnest(top_games), NULL
FROM usable
UNION ALL
SELECT model_name, 'rejected', 0, 0, NULL, NULL FROM saved_models ANTI JOIN usable USING (model_name)
