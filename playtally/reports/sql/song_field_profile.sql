WITH fields AS (
    SELECT unnest(['popularity', 'duration_ms', 'danceability', 'energy', 'key', 'loudness', 'mode',
        'speechiness', 'acousticness', 'liveness', 'valence']) AS column_name
),
cells AS (
    SELECT column_name, text, true AS delivered, try_cast(regexp_extract(
        text, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE) AS number
    FROM (SELECT COLUMNS(*)::VARCHAR FROM songs)
        UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, count(delivered) FILTER (text IS NULL) AS null_count,
    count(number) AS number_count, count(text) FILTER (number IS NULL) AS invalid_count,
    min(number) AS min_value, max(number) AS max_value, avg(number) AS mean_value
FROM fields LEFT JOIN cells USING (column_name) GROUP BY column_name
