WITH $play_views,
checks AS (
    SELECT source_no, 'user_id' AS column_name, user_id IS NULL AS missing, false AS invalid
    FROM parsed_plays
    UNION ALL SELECT source_no, 'track_id', track_id IS NULL, false FROM parsed_plays
    UNION ALL SELECT source_no, 'listen_time', listen_time IS NULL,
        listen_time IS NULL AND delivered_time IS NOT NULL FROM parsed_plays
)
SELECT source_no, column_name, count(*) AS row_count, count(*) FILTER (missing) AS null_count,
    count(*) FILTER (invalid) AS invalid_count, bool_or(missing) AS warning
FROM checks GROUP BY ALL
