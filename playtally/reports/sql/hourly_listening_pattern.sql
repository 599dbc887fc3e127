WITH $play_views
SELECT track_genre, isodow(date)::INT AS weekday, hour(listen_time)::INT AS hour,
    count(*) AS listen_count, count(DISTINCT user_id) AS unique_listeners,
    count(*) / sum(count(*)) OVER (PARTITION BY track_genre) AS genre_share
FROM joined_plays GROUP BY 1, 2, 3
