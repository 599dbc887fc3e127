WITH $play_views
SELECT DISTINCT ON (user_id, track_id, listen_time)
    user_id, track_id, listen_time, source_no, delivery_date
FROM clean_plays ORDER BY user_id, track_id, listen_time, delivery_date, source_no
