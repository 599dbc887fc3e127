WITH $play_views
SELECT plays.user_id, plays.track_id, listen_time, users.* EXCLUDE (user_id),
    parsed_songs.* EXCLUDE (
        track_id, duration_ms_number, danceability_number, energy_number, valence_number),
    duration_ms_number / 1000 AS duration_seconds
FROM plays JOIN users ON plays.user_id = users.user_id
JOIN parsed_songs ON plays.track_id = parsed_songs.track_id
