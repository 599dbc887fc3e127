WITH $play_views,
days AS (SELECT date, track_genre, count(*) AS plays FROM joined_plays GROUP BY ALL),
spans AS (
    SELECT days.date, track_genre,
        (sum(past.plays) FILTER (days.date - past.date BETWEEN 0 AND 6))::BIGINT AS recent_count,
        coalesce(sum(past.plays) FILTER (days.date - past.date BETWEEN 7 AND 13), 0)::BIGINT
            AS previous_count,
        recent_count / nullif(previous_count, 0) AS growth
    FROM days JOIN days AS past USING (track_genre) GROUP BY days.date, track_genre
)
SELECT *, row_number() OVER (PARTITION BY date
    ORDER BY growth DESC NULLS LAST, recent_count DESC, track_genre)::INT AS trend_rank
FROM spans
