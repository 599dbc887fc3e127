WITH $play_views
SELECT grouping(user_country, age_decade, track_genre)::INT AS level, user_country, age_decade,
    track_genre, count(*) AS listen_count, count(DISTINCT user_id) AS unique_listeners,
    sum(seconds) AS total_listening_seconds
FROM (SELECT *, if(user_age BETWEEN 1 AND 120, user_age // 10 * 10, NULL) AS age_decade
    FROM joined_plays)
GROUP BY CUBE (user_country, age_decade, track_genre) HAVING count(*) > 0
