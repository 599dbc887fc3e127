WITH calendar AS (
    SELECT export_date, row_number() OVER in_order AS number,
        lead(export_date) OVER in_order AS next_date
    FROM (SELECT DISTINCT export_date FROM song_exports)
    WINDOW in_order AS (ORDER BY export_date)
),
held AS (
    SELECT DISTINCT track_id, artists, album_name, track_name, duration_ms, track_genre, export_date
    FROM song_exports WHERE track_id IS NOT NULL
),
runs AS (
    SELECT *, number - row_number() OVER (
        PARTITION BY track_id, artists, album_name, track_name, duration_ms, track_genre
        ORDER BY number) AS run
    FROM held JOIN calendar USING (export_date)
)
SELECT track_id, artists, album_name, track_name, duration_ms, track_genre,
    min(export_date) AS valid_from, last(next_date ORDER BY number) AS valid_to,
    count(*) AS export_count
FROM runs GROUP BY track_id, artists, album_name, track_name, duration_ms, track_genre, run
