SELECT
    count(DISTINCT user_id) AS cohort_users,
    count(DISTINCT user_id) FILTER (is_franchise) AS franchise_users,
    count(DISTINCT user_id) FILTER (NOT is_franchise) AS other_title_users,
    coalesce(sum(hours) FILTER (is_franchise), 0) AS franchise_hours,
    coalesce(sum(hours) FILTER (NOT is_franchise), 0) AS other_hours,
    100 * franchise_hours / nullif(franchise_hours + other_hours, 0) AS pct
FROM labelled_plays WHERE persona_id = 2
