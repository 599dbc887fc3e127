WITH $play_views
SELECT track_genre || '#' || date AS genre_date_key, date, track_genre, count(*) AS listen_count,
    delivery_date, source_no
FROM joined_plays WHERE track_genre IS NOT NULL GROUP BY date, track_genre, delivery_date, source_no
QUALIFY row_number() OVER (PARTITION BY genre_date_key
    ORDER BY delivery_date DESC, source_no DESC) = 1
