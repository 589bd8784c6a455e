WITH clusters AS ({cluster_profiles}),
spender AS (
    SELECT raw_cluster FROM clusters
    ORDER BY median_total_hours * median_purchased DESC, raw_cluster LIMIT 1
),
collector AS (
    SELECT raw_cluster FROM clusters WHERE raw_cluster NOT IN (FROM spender)
    ORDER BY median_purchased DESC, raw_cluster LIMIT 1
),
specialist AS (
    SELECT raw_cluster FROM clusters WHERE raw_cluster NOT IN (FROM spender UNION FROM collector)
    ORDER BY median_max_hours DESC, raw_cluster LIMIT 1
)
SELECT
    *,
    CASE raw_cluster
        WHEN (FROM spender) THEN 0 WHEN (FROM collector) THEN 1 WHEN (FROM specialist) THEN 2 ELSE 3
    END AS persona_id
FROM clusters
