WITH $play_views
SELECT date, track_genre, sum(seconds) AS total_listening_seconds,
    sum(sum(seconds)) OVER (PARTITION BY track_genre ORDER BY date) AS cumulative_seconds
FROM joined_plays GROUP BY date, track_genre
