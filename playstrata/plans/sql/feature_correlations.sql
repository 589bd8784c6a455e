WITH measured AS (
    SELECT
        a.feature_index AS feature_a, b.feature_index AS feature_b,
        corr(a.x, b.x) AS raw_correlation, corr(a.z, b.z) AS z_correlation
    FROM player_z a JOIN player_z b USING (model_name, id)
    WHERE model_name = 'current' AND a.feature_index < b.feature_index
    GROUP BY feature_a, feature_b
    HAVING min(a.x) < max(a.x) AND min(b.x) < max(b.x)
)
SELECT feature_a::INT AS feature_a, feature_b::INT AS feature_b, raw_correlation, z_correlation
FROM range(26) a (feature_a)
JOIN range(26) b (feature_b) ON feature_a < feature_b
LEFT JOIN measured USING (feature_a, feature_b)
