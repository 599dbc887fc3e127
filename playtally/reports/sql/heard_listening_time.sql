WITH $play_views,
heard_plays AS (
    SELECT *, least(length, date_diff('microsecond', listen_time, lead(listen_time)
        OVER (PARTITION BY user_id ORDER BY listen_time, track_id)) / 1e6) AS heard
    FROM (SELECT DISTINCT user_id, track_id, listen_time, date, length FROM timed_plays)
)
SELECT date, track_genre, count(*) AS distinct_plays, sum(length) AS full_seconds,
    sum(heard) AS heard_seconds, avg((heard < least(length, 30))::INT) AS skip_rate
FROM heard_plays
JOIN (SELECT DISTINCT track_id, track_genre FROM songs WHERE track_genre IS NOT NULL)
    USING (track_id)
GROUP BY date, track_genre
