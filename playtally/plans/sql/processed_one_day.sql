WITH $play_views
SELECT date AS listen_date, source_no, user_id, track_id, listen_time, user_country, track_name,
    track_genre, seconds AS duration_seconds
FROM joined_plays WHERE date = DATE '2024-06-25'
