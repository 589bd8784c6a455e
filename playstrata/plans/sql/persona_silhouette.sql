WITH coordinates AS (
    SELECT user_id, persona_id, generate_subscripts(point, 1) AS axis, unnest(point) AS x FROM labelled
),
sums AS (
    SELECT persona_id AS other, axis, count(*) AS n, sum(x) AS xs, sum(x * x) AS squares
    FROM coordinates GROUP BY ALL
),
-- A player's summed squared distance to all players of each persona.
distances AS (
    SELECT user_id, persona_id, other, n, sum(n * x * x - 2 * x * xs + squares) AS summed
    FROM coordinates JOIN sums USING (axis) GROUP BY ALL
),
silhouettes AS (
    SELECT
        persona_id,
        max(summed / nullif(n - 1, 0)) FILTER (other = persona_id) AS a,
        min(summed / n) FILTER (other <> persona_id) AS b,
        coalesce((b - a) / nullif(greatest(a, b), 0), 0) AS silhouette
    FROM distances GROUP BY user_id, persona_id
)
SELECT
    persona_id, count(*) AS players, avg(silhouette) AS mean_silhouette,
    count(*) FILTER (silhouette < 0) AS misfits
FROM silhouettes GROUP BY persona_id
