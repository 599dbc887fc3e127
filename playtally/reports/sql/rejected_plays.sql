WITH $play_views
SELECT user_id, track_id, delivered_time AS listen_time, source_no, delivery_date,
    CASE WHEN user_id IS NULL THEN 'null_user_id' WHEN track_id IS NULL THEN 'null_track_id'
        WHEN delivered_time IS NULL THEN 'null_listen_time' ELSE 'invalid_listen_time' END AS reason
FROM parsed_plays WHERE NOT is_clean
