WITH $play_views
SELECT date, track_genre, unique_listeners, 'unique_listeners' AS metric_type, genre_date_key
FROM genre_days WHERE source_no IS NULL
