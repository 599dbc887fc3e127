WITH $play_views
SELECT date, track_genre, count(*) AS listen_count,
    row_number() OVER (PARTITION BY date ORDER BY count(*) DESC, track_genre NULLS LAST)::INT
        AS rank,
    date BETWEEN DATE '2024-06-01' AND DATE '2024-06-30' AS backfilled
FROM joined_plays WHERE backfilled OR delivery_date <= date + 1 GROUP BY date, track_genre
