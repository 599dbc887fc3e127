WITH $play_views,
pauses AS (
    SELECT user_id, listen_time,
        listen_time - lag(listen_time) OVER (PARTITION BY user_id ORDER BY listen_time) AS pause
    FROM clean_plays WHERE delivery_date - date BETWEEN 0 AND 7
)
SELECT user_id, min(listen_time) AS session_start, max(listen_time) AS last_play,
    count(*) AS listen_count
FROM (SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTES)
    OVER (PARTITION BY user_id ORDER BY listen_time) AS breaks FROM pauses)
GROUP BY user_id, breaks
