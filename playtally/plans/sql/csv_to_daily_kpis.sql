WITH $csv_views,
listeners AS (
    SELECT listen_time::DATE AS date, track_genre, user_id, count(*) AS plays,
        sum(if(duration_ms IS NULL, 0, try_cast(regexp_extract(duration_ms,
            '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE) / 1000)) AS seconds
    FROM csv_plays LEFT JOIN csv_users USING (user_id) LEFT JOIN csv_songs USING (track_id)
    WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND listen_time IS NOT NULL GROUP BY ALL
)
SELECT date, track_genre, sum(plays)::BIGINT AS listen_count, count(*) AS unique_listeners,
    sum(seconds) AS total_listening_seconds, avg(seconds) AS avg_listening_time_per_user
FROM listeners GROUP BY ALL
