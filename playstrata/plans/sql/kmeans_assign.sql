SELECT
    user_id, nearest[1].position AS raw_cluster, nearest[1].distance AS squared_distance,
    nearest[2].position AS runner_up_cluster, nearest[2].distance - nearest[1].distance AS margin
FROM (
    SELECT
        user_id,
        list_sort(list_transform(distances, lambda d, i: {'distance': d, 'position': (i - 1)::INT}))
            AS nearest
    FROM labelled
)
