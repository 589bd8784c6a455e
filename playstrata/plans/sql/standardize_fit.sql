SELECT feature_index, avg(y) AS feature_mean, if(min(x) = max(x), 1, stddev_pop(y)) AS feature_scale
FROM player_z WHERE model_name = 'current' GROUP BY feature_index
