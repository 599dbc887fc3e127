WITH $play_views
SELECT source_no, date, count(*) AS processed_rows, count(DISTINCT [track_genre]) AS kpi_rows,
    count(*) AS listen_count
FROM joined_plays GROUP BY ALL
