WITH $play_views
SELECT user_id, session_no::INT AS session_no, min(listen_time) AS session_start,
    max(listen_time) AS last_play, count(*) AS listen_count,
    count(DISTINCT track_id) AS distinct_tracks, sum(length) AS listening_seconds
FROM session_plays GROUP BY 1, 2
