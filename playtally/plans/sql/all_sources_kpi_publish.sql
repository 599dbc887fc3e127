WITH $play_views
SELECT DISTINCT ON (kpi, item_key) kpi, item_key, date, track_genre, value, rank
FROM kpi_items WHERE source_no IS NULL AND item_key IS NOT NULL
ORDER BY kpi, item_key, rank
