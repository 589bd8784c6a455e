WITH split AS (
    SELECT
        file_name, line_text || ',' AS line,
        regexp_extract_all(line, '("(?:[^"]|"")*"|[^",][^,]*|),', 1) AS raw
    FROM log_lines
),
unquoted AS (
    SELECT
        file_name,
        list_transform(
            raw, lambda f: nullif(if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f), '')
        ) AS fields
    FROM split
    WHERE len(raw) = 5 AND array_to_string(raw, ',') || ',' = line
)
SELECT
    file_name, try_cast(fields[1] AS BIGINT) AS user_id,
    fields[2] AS game_name, fields[3] AS behavior,
    CASE WHEN regexp_full_match(fields[4], ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *')
        AND isfinite(try_cast(fields[4] AS DOUBLE)) THEN try_cast(fields[4] AS DOUBLE)
        ELSE 0 END AS hours
FROM unquoted
WHERE fields[1] IS NULL OR (regexp_full_match(fields[1], '[+-]?[0-9]+') AND user_id IS NOT NULL)
