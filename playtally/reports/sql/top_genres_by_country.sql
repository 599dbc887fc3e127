WITH $play_views
SELECT date, user_country, row_number() OVER (PARTITION BY date, user_country
        ORDER BY count(*) DESC, track_genre NULLS LAST)::INT AS rank,
    track_genre, count(*) AS listen_count,
    count(*) / sum(count(*)) OVER (PARTITION BY date, user_country) AS country_share
FROM joined_plays GROUP BY date, user_country, track_genre QUALIFY rank <= 5
