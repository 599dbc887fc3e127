WITH $play_views,
unmatched AS (
    SELECT 'user' AS kind, user_id::VARCHAR AS key_value, listen_time
    FROM clean_plays ANTI JOIN users USING (user_id)
    UNION ALL SELECT 'track', track_id, listen_time
    FROM clean_plays ANTI JOIN songs USING (track_id)
)
SELECT kind, key_value, count(*) AS listen_count, min(listen_time) AS first_listen,
    max(listen_time) AS last_listen
FROM unmatched GROUP BY ALL
