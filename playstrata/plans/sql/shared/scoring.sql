-- Every stage of scoring under each model, from {subject}_measures and {subject}_title_hours.
{subject}_measure_values AS (
    SELECT
        id, unnest(range(6)) AS feature_index,
        unnest([total_play_hours, average_play_hours, max_play_hours,
            unique_games_played, games_purchased, play_to_purchase_ratio]::DOUBLE[]) AS x
    FROM {subject}_measures
),
{subject}_features AS (
    SELECT model_name, id, feature_index, x FROM models, {subject}_measure_values
    UNION ALL
    SELECT model_name, id, 5 + place, coalesce(hours, 0)
    FROM (SELECT model_titles.*, id FROM model_titles, {subject}_measures)
    LEFT JOIN {subject}_title_hours USING (id, game_name)
),
{subject}_z AS (
    SELECT
        model_name, id, feature_index::INT AS feature_index, x,
        CASE
            WHEN x >= 0 AND power = 0 THEN ln(1 + x)
            WHEN x >= 0 THEN (pow(1 + x, power) - 1) / power
            WHEN power = 2 THEN -ln(1 - x)
            ELSE -(pow(1 - x, 2 - power) - 1) / (2 - power)
        END AS y,
        (y - mean) / scale AS z
    FROM {subject}_features
    JOIN (
        SELECT
            model_name, generate_subscripts(lambdas, 1) - 1 AS feature_index,
            unnest(lambdas) AS power, unnest(means) AS mean, unnest(scales) AS scale
        FROM models
    ) USING (model_name, feature_index)
),
{subject}_labels AS (
    SELECT
        * EXCLUDE (cluster_personas),
        (list_position(distances, list_min(distances)) - 1)::INT AS raw_cluster,
        cluster_personas[raw_cluster + 1] AS persona_id
    FROM (
        SELECT
            * EXCLUDE (centroids),
            list_transform(centroids, lambda c: pow(list_distance(c, point), 2)) AS distances
        FROM (
            SELECT
                model_name, id, xs, zs, centroids, cluster_personas,
                list_transform(components, lambda c: list_dot_product(c, zs)) AS point
            FROM (
                SELECT
                    model_name, id,
                    list(x ORDER BY feature_index) AS xs, list(z ORDER BY feature_index) AS zs
                FROM {subject}_z GROUP BY ALL
            )
            JOIN models USING (model_name)
        )
    )
),
{subject}_current AS (SELECT * FROM {subject}_labels WHERE model_name = 'current')
