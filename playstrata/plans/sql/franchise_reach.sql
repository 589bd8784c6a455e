SELECT
    count(DISTINCT user_id) FILTER (is_franchise) AS franchise_users,
    100 * franchise_users / nullif(count(DISTINCT user_id), 0) AS pct_of_users
FROM plays
