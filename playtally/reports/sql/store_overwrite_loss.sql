WITH $play_views
SELECT date, track_genre, count(DISTINCT source_no) AS source_count, stored_source,
    count(*) FILTER (source_no = stored_source) AS stored_count, count(*) AS true_count,
    count(*) FILTER (source_no <> stored_source) AS lost_count
FROM (SELECT *, max(source_no) OVER (PARTITION BY date, track_genre) AS stored_source
    FROM joined_plays WHERE track_genre IS NOT NULL)
GROUP BY date, track_genre, stored_source
