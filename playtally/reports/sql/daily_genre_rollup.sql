WITH $play_views
SELECT date, track_genre, source_no, listen_count, unique_listeners, total_listening_seconds,
    avg_listening_time_per_user
FROM genre_days
