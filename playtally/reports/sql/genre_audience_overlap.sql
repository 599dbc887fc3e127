WITH $play_views,
audience AS (
    SELECT user_id, track_genre, count(*) OVER (PARTITION BY track_genre) AS listeners
    FROM genre_plays GROUP BY user_id, track_genre
)
SELECT a.track_genre AS genre_a, b.track_genre AS genre_b, a.listeners AS listeners_a,
    b.listeners AS listeners_b, count(*) AS shared_listeners,
    count(*) / (a.listeners + b.listeners - count(*)) AS jaccard
FROM audience AS a JOIN audience AS b ON a.user_id = b.user_id AND a.track_genre < b.track_genre
GROUP BY 1, 2, 3, 4
