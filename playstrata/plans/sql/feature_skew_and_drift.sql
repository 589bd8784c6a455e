SELECT
    feature_index, count(*) FILTER (x <> 0) AS nonzero_players,
    CASE WHEN min(x) < max(x) THEN avg(pow(dx, 3)) / pow(var_pop(x), 1.5) END AS raw_skew,
    avg(z) AS z_mean,
    if(min(x) < max(x), stddev_pop(z), 0) AS z_deviation,
    CASE WHEN min(x) < max(x) THEN avg(pow(dz, 3)) / pow(var_pop(z), 1.5) END AS z_skew
FROM (
    SELECT *, x - avg(x) OVER feature AS dx, z - avg(z) OVER feature AS dz
    FROM player_z WHERE model_name = 'current'
    WINDOW feature AS (PARTITION BY feature_index)
)
GROUP BY feature_index
