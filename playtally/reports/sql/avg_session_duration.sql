WITH $play_views,
sessions AS (
    SELECT start::DATE AS date, count(*) AS plays,
        max(date_diff('microsecond', start, listen_time) / 1e6 + length) AS seconds
    FROM (SELECT *, min(listen_time) OVER (PARTITION BY user_id, session_no) AS start
        FROM session_plays)
    GROUP BY user_id, start
)
SELECT date, count(*) AS session_count, avg(seconds) AS avg_session_seconds,
    median(seconds) AS median_session_seconds, avg(plays) AS avg_plays_per_session
FROM sessions GROUP BY date
