WITH $play_views
SELECT * FROM kpi_items WHERE source_no IS NOT NULL
