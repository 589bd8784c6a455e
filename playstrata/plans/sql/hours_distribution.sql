WITH bands AS (
    SELECT band::INT AS band, count(*) AS players, sum(total_play_hours) AS hours
    FROM player_measures
    JOIN range(1025) AS all_bands (band)
        ON total_play_hours < pow(2, band) AND (band = 0 OR total_play_hours >= pow(2, band - 1))
    GROUP BY ALL
)
SELECT
    *,
    100 * sum(players) OVER from_here / sum(players) OVER () AS pct_players_from_here,
    100 * sum(hours) OVER from_here / nullif(sum(hours) OVER (), 0) AS pct_hours_from_here
FROM bands
WINDOW from_here AS (ORDER BY band DESC)
