WITH $play_views
SELECT source_no, date, track_genre, listen_count, rank FROM genre_days WHERE source_no IS NOT NULL
