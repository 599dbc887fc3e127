WITH $play_views,
everyone AS (
    SELECT user_id, bool_or(registered) AS registered
    FROM (SELECT user_id, true AS registered FROM users
        UNION SELECT user_id, false FROM clean_plays)
    WHERE user_id IS NOT NULL GROUP BY user_id
),
favourites AS (
    SELECT user_id, track_genre AS top_genre FROM genre_plays GROUP BY user_id, track_genre
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, track_genre) = 1
)
SELECT user_id, registered, count(track_id) AS listen_count, count(DISTINCT date) AS active_days,
    count(DISTINCT track_id) AS distinct_tracks, coalesce(sum(length), 0) AS listening_seconds,
    min(listen_time) AS first_listen, max(listen_time) AS last_listen, top_genre
FROM everyone LEFT JOIN timed_plays USING (user_id) LEFT JOIN favourites USING (user_id)
GROUP BY ALL
