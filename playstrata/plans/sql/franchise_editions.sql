SELECT
    persona_id, persona, median(editions) AS median_editions,
    round_even(avg(editions) * 100, 0) / 100 AS mean_editions, max(editions) AS max_editions
FROM fans GROUP BY ALL
