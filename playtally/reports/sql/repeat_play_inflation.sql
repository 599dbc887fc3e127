WITH $play_views
SELECT date, track_genre, count(*) AS listen_count,
    count(DISTINCT (user_id, track_id, listen_time)) AS distinct_plays,
    (listen_count - distinct_plays) / listen_count AS repeat_share
FROM genre_plays GROUP BY date, track_genre
