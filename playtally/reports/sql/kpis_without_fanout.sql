WITH $play_views,
first_listings AS (
    SELECT DISTINCT ON (track_id) * FROM parsed_songs
    ORDER BY track_id, id NULLS LAST, track_genre NULLS LAST, duration_ms NULLS LAST
),
listeners AS (
    SELECT date, track_genre, user_id, count(*) AS plays,
        sum(if(duration_ms IS NULL, 0, duration_ms_number / 1000)) AS seconds
    FROM clean_plays LEFT JOIN first_listings USING (track_id) GROUP BY ALL
)
SELECT date, track_genre, sum(plays)::BIGINT AS listen_count, count(*) AS unique_listeners,
    sum(seconds) AS total_listening_seconds, avg(seconds) AS avg_listening_time_per_user
FROM listeners GROUP BY ALL
