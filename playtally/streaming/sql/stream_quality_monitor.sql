WITH $play_views
SELECT delivery_date, source_no, count(*) AS row_count,
    count(*) - count(user_id) AS null_user_ids, count(*) - count(track_id) AS null_track_ids,
    count(*) - count(listen_time) AS null_listen_times,
    count(track_id) FILTER (NOT EXISTS (FROM songs WHERE track_id = p.track_id)) AS unknown_tracks,
    NOT bool_and(is_clean) AS warning
FROM parsed_plays AS p GROUP BY delivery_date, source_no
