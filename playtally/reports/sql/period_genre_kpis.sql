WITH $play_views
SELECT period, date_trunc(period, date)::DATE AS period_start, track_genre,
    count(*) AS listen_count, count(DISTINCT user_id) AS unique_listeners,
    sum(seconds) AS total_listening_seconds,
    sum(seconds) / count(DISTINCT user_id) FILTER (seconds IS NOT NULL)
        AS avg_listening_time_per_user
FROM (SELECT *, unnest(['week', 'month']) AS period FROM joined_plays) GROUP BY ALL
