WITH $play_views
SELECT genre_date_key, date, track_genre, listen_count, unique_listeners, total_listening_seconds,
    avg_listening_time_per_user
FROM genre_days WHERE source_no IS NULL AND track_genre IS NOT NULL
