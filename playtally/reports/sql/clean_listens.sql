WITH $play_views
SELECT user_id, track_id, listen_time, source_no, delivery_date, date FROM clean_plays
