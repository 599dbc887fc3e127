WITH $play_views,
counts AS (
    SELECT date, track_genre, count(*) FILTER (delivery_date <= date + 1) AS first_count,
        count(*) AS final_count
    FROM joined_plays GROUP BY date, track_genre
)
SELECT *,
    if(first_count > 0, row_number()
        OVER (PARTITION BY date ORDER BY first_count DESC, track_genre NULLS LAST), NULL)::INT
        AS first_rank,
    row_number() OVER (PARTITION BY date ORDER BY final_count DESC, track_genre NULLS LAST)::INT
        AS final_rank,
    (final_count - first_count) / final_count AS late_share
FROM counts
