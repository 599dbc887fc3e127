WITH $play_views
SELECT date, track_genre, count(DISTINCT user_id) FILTER (date = first_day) AS new_listeners,
    count(DISTINCT user_id) FILTER (date > first_day) AS returning_listeners,
    (sum(new_listeners) OVER (PARTITION BY track_genre ORDER BY date))::BIGINT AS listeners_to_date
FROM (SELECT *, min(date) OVER (PARTITION BY user_id, track_genre) AS first_day FROM genre_plays)
GROUP BY date, track_genre
