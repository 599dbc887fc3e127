WITH $play_views,
joined_counts AS (SELECT delivery_date, source_no, count(*) AS joined FROM joined_plays
    WHERE track_id <> '' GROUP BY ALL),
counts AS (
    SELECT delivery_date, source_no, missing, len(missing) = 0 AS sound,
        count(is_clean) AS delivered_rows, delivered_rows - count(user_id) AS no_user,
        delivered_rows - count(nullif(track_id, '')) AS no_track,
        delivered_rows - count(listen_time) AS no_time
    FROM checked_files LEFT JOIN parsed_plays USING (delivery_date, source_no)
    WHERE source_no IS NOT NULL GROUP BY delivery_date, source_no, missing
)
SELECT delivery_date, source_no, if(sound, 'ingested', 'skipped') AS status,
    coalesce(array_to_string(missing, ','), '') AS missing_columns, delivered_rows,
    if(sound, no_user, NULL) AS null_user_ids, if(sound, no_track, NULL) AS null_track_ids,
    if(sound, no_time, NULL) AS null_listen_times,
    if(sound, coalesce(joined, 0), 0) AS processed_rows
FROM counts LEFT JOIN joined_counts USING (delivery_date, source_no)
