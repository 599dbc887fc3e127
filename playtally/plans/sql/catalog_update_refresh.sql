WITH $play_views,
catalogs AS (
    SELECT *, dense_rank() OVER (ORDER BY export_date DESC) AS age FROM timed_song_exports
),
changed AS (
    SELECT track_id FROM catalogs GROUP BY track_id, track_genre, duration_ms
    HAVING count(*) FILTER (age = 1) <> count(*) FILTER (age = 2)
),
listeners AS (
    SELECT date, track_genre, user_id, count(*) AS plays,
        sum(if(duration_ms IS NULL, 0, seconds)) AS heard
    FROM clean_plays LEFT JOIN users USING (user_id)
    LEFT JOIN (FROM catalogs WHERE age = 1) USING (track_id) GROUP BY ALL
)
SELECT date, track_genre, sum(plays)::BIGINT AS listen_count, count(*) AS unique_listeners,
    sum(heard) AS total_listening_seconds, avg(heard) AS avg_listening_time_per_user,
    date IN (SELECT date FROM clean_plays SEMI JOIN changed USING (track_id)) AS refreshed
FROM listeners GROUP BY date, track_genre
