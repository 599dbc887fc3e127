WITH $play_views
SELECT DISTINCT ON (kpi, item_key) kpi, item_key, source_no, date, track_genre, value, rank
FROM kpi_items WHERE source_no IS NOT NULL AND item_key IS NOT NULL
ORDER BY kpi, item_key, source_no DESC, rank
