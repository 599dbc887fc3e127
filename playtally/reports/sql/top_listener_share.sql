WITH $play_views
SELECT date, track_genre, user_id, count(*) AS listen_count,
    count(*) / sum(count(*)) OVER (PARTITION BY date, track_genre) AS genre_share
FROM genre_plays GROUP BY date, track_genre, user_id
QUALIFY row_number() OVER (PARTITION BY date, track_genre ORDER BY count(*) DESC, user_id) = 1
