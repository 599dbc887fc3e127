WITH $play_views,
editions AS (
    SELECT 'new' AS edition, * FROM joined_plays
    UNION ALL SELECT 'old', * FROM joined_plays
    WHERE delivery_date <= (SELECT max(delivery_date) - 7 FROM plays)
),
charts AS (
    SELECT edition, track_genre || '#' || date || '#' || track_id AS genre_date_song_key,
        count(*) AS plays, row_number() OVER (PARTITION BY edition, date, track_genre
            ORDER BY count(*) DESC, track_id, track_name NULLS LAST)::INT AS rank
    FROM editions WHERE track_genre IS NOT NULL
    GROUP BY edition, date, track_genre, track_id, track_name QUALIFY rank <= 3
),
pairs AS (
    SELECT genre_date_song_key,
        max(plays) FILTER (edition = 'old') AS old_count,
        min(rank) FILTER (edition = 'old') AS old_rank,
        max(plays) FILTER (edition = 'new') AS new_count,
        min(rank) FILTER (edition = 'new') AS new_rank
    FROM charts GROUP BY ALL
)
SELECT genre_date_song_key,
    CASE WHEN old_rank IS NULL THEN 'insert' WHEN new_rank IS NULL THEN 'delete' ELSE 'update' END
        AS action,
    old_count, old_rank, new_count, new_rank
FROM pairs WHERE old_count IS DISTINCT FROM new_count OR old_rank IS DISTINCT FROM new_rank
