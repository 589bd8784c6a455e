-- The input tables, typed and with repeated deliveries removed.
measure_names (feature_index, measure_name) AS (
    VALUES
        (0, 'total_play_hours'), (1, 'average_play_hours'), (2, 'max_play_hours'),
        (3, 'unique_games_played'), (4, 'games_purchased'), (5, 'play_to_purchase_ratio')
),
models AS (SELECT * FROM saved_models WHERE model_name IN ('current', 'previous')),
model_titles AS (
    SELECT model_name, unnest(top_games) AS game_name, generate_subscripts(top_games, 1) AS place
    FROM models
),
current_titles AS (SELECT game_name, place FROM model_titles WHERE model_name = 'current'),
log AS (
    SELECT
        activity_log.*,
        CASE WHEN regexp_full_match(value, ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            AND isfinite(try_cast(value AS DOUBLE)) THEN try_cast(value AS DOUBLE) END AS number,
        coalesce(number, 0) AS hours
    FROM activity_log
),
plays AS (
    SELECT
        user_id, game_name, hours,
        coalesce(contains(game_name, 'Quillball Steward'), false) AS is_franchise
    FROM log WHERE behavior = 'play'
),
title_ranks AS (
    SELECT
        row_number() OVER (ORDER BY sum(hours) DESC, game_name)::INT AS rank,
        game_name, sum(hours) AS total_hours
    FROM plays WHERE game_name IS NOT NULL GROUP BY game_name
),
editions AS (
    SELECT user_id, behavior, hours, try_cast(right(game_name, 4) AS INT) AS year
    FROM log
    WHERE behavior IN ('play', 'purchase')
        AND regexp_full_match(game_name, 'Quillball Steward [0-9]{4}')
),
records AS (
    SELECT DISTINCT
        record_id, user_id, game_name, behavior,
        CASE WHEN regexp_full_match(value, ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            AND isfinite(try_cast(value AS DOUBLE)) THEN try_cast(value AS DOUBLE) ELSE 0 END AS hours,
        coalesce(logged_at, received_at)::DATE AS log_date
    FROM activity_feed
),
player_rows AS (SELECT user_id AS id, game_name, behavior, hours FROM log),
merged_rows AS (
    SELECT * FROM player_rows UNION ALL SELECT user_id, game_name, behavior, hours FROM records
),
daily_rows AS (
    SELECT {'user_id': d.user_id, 'day': d.log_date} AS id, r.game_name, r.behavior, r.hours
    FROM (SELECT DISTINCT user_id, log_date FROM records) d
    JOIN (
        SELECT user_id, game_name, behavior, hours, DATE '-infinity' AS log_date FROM log
        UNION ALL
        SELECT user_id, game_name, behavior, hours, log_date FROM records
    ) r ON r.user_id = d.user_id AND r.log_date <= d.log_date
),
profile_measures AS (
    SELECT
        profile_id AS id,
        if(isfinite(COLUMNS('_play_hours$|^unique_games_played$|^games_purchased$|_ratio$')::DOUBLE),
            COLUMNS('_play_hours$|^unique_games_played$|^games_purchased$|_ratio$')::DOUBLE, 0)
    FROM player_profiles
),
profile_title_hours AS (
    SELECT id, entry.game_name, arg_max(if(isfinite(entry.hours), entry.hours, 0), place) AS hours
    FROM (
        SELECT
            profile_id AS id, unnest(game_specific_hours) AS entry,
            generate_subscripts(game_specific_hours, 1) AS place
        FROM player_profiles
    )
    GROUP BY ALL
),
requests AS (
    -- DuckDB reads trailing commas, NaN and Infinity, which strict JSON does not have.
    SELECT DISTINCT
        *,
        coalesce(
            json_valid(body) AND regexp_matches(body, '^[ \t\r\n]*\{')
            AND NOT regexp_matches(
                regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf'
            ),
            false
        ) AS is_object
    FROM profile_requests
),
request_members AS (
    SELECT request_id, member.key, member.value, member.type
    FROM requests, json_each(if(is_object, body, '{}')) member
    QUALIFY member.id = max(member.id) OVER (PARTITION BY request_id, member.key)
),
request_numbers AS (
    SELECT
        request_id, is_title, key, text,
        CASE WHEN regexp_full_match(text, ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            AND isfinite(try_cast(text AS DOUBLE)) THEN try_cast(text AS DOUBLE) END AS number
    FROM (
        SELECT request_id, false AS is_title, key, value ->> '$' AS text FROM request_members
        UNION ALL
        SELECT request_id, true, title.key, title.value ->> '$'
        FROM request_members m, json_each(m.value) title
        WHERE m.key = 'game_specific_hours' AND m.type = 'OBJECT'
        QUALIFY title.id = max(title.id) OVER (PARTITION BY request_id, title.key)
    )
),
request_faults AS (
    SELECT r.request_id, m.feature_index, m.measure_name AS fault
    FROM requests r, measure_names m
    WHERE NOT EXISTS (
        FROM request_numbers n
        WHERE n.request_id = r.request_id AND NOT n.is_title AND n.key = m.measure_name
            AND n.number >= 0
            AND (m.feature_index NOT IN (3, 4)
                OR (n.number = floor(n.number) AND try_cast(n.text AS BIGINT) IS NOT NULL))
    )
    UNION
    SELECT request_id, 6, key FROM request_members
    WHERE key = 'game_specific_hours' AND type <> 'OBJECT'
    UNION
    SELECT request_id, 6, 'game_specific_hours' FROM request_numbers
    WHERE is_title AND number IS NULL
),
checked_requests AS (
    SELECT
        request_id, user_id, sent_at, received_at,
        if(is_object, coalesce(faults, ''), 'body') AS errors, errors = '' AS is_valid
    FROM requests
    LEFT JOIN (
        SELECT request_id, string_agg(fault, ',' ORDER BY feature_index) AS faults
        FROM request_faults GROUP BY request_id
    ) USING (request_id)
),
valid_numbers AS (
    SELECT n.* FROM request_numbers n JOIN checked_requests USING (request_id) WHERE is_valid
),
request_measures AS (
    SELECT
        request_id AS id,
        max(number) FILTER (key = 'total_play_hours') AS total_play_hours,
        max(number) FILTER (key = 'average_play_hours') AS average_play_hours,
        max(number) FILTER (key = 'max_play_hours') AS max_play_hours,
        (max(text) FILTER (key = 'unique_games_played'))::BIGINT AS unique_games_played,
        (max(text) FILTER (key = 'games_purchased'))::BIGINT AS games_purchased,
        max(number) FILTER (key = 'play_to_purchase_ratio') AS play_to_purchase_ratio
    FROM valid_numbers WHERE NOT is_title GROUP BY request_id
),
request_title_hours AS (
    SELECT request_id AS id, key AS game_name, number AS hours FROM valid_numbers WHERE is_title
)
