WITH $csv_views
SELECT * FROM csv_songs
