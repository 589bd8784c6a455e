SELECT
    raw_cluster, count(*) AS players,
    median(total_play_hours) AS median_total_hours, median(games_purchased) AS median_purchased,
    median(max_play_hours) AS median_max_hours, median(play_to_purchase_ratio) AS median_ratio
FROM labelled GROUP BY raw_cluster
