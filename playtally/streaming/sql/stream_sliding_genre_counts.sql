WITH $play_views
SELECT window_start, window_start + INTERVAL 60 MINUTES AS window_end, track_genre,
    count(*) AS listen_count
FROM (
    SELECT track_genre, time_bucket(INTERVAL 15 MINUTES, listen_time)
        - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM genre_plays WHERE delivery_date - date BETWEEN 0 AND 7
)
GROUP BY window_start, track_genre
