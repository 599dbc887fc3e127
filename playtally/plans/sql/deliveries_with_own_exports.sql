WITH $play_views,
dated_plays AS (
    SELECT *,
        (SELECT max(export_date) FROM user_exports WHERE export_date <= delivery_date)
            AS users_export,
        (SELECT max(export_date) FROM song_exports WHERE export_date <= delivery_date)
            AS songs_export
    FROM clean_plays
)
SELECT delivery_date, source_no, date AS listen_date, p.user_id, p.track_id, listen_time,
    users_export, songs_export, user_age, user_country, track_name, track_genre,
    if(duration_ms IS NULL, 0, seconds) AS duration_seconds
FROM dated_plays p
LEFT JOIN user_exports u ON u.user_id = p.user_id AND u.export_date = users_export
LEFT JOIN timed_song_exports s ON s.track_id = p.track_id AND s.export_date = songs_export
