WITH $play_views
SELECT date, track_genre, listen_count, unique_listeners, total_listening_seconds,
    avg_listening_time_per_user,
    date IN (SELECT date FROM clean_plays
        WHERE delivery_date = (SELECT max(delivery_date) FROM plays)) AS refreshed
FROM genre_days WHERE source_no IS NULL
