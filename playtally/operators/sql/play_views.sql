-- Plays parsed, cleaned and left-joined to their users and songs rows.
time_texts AS (SELECT DISTINCT listen_time AS text FROM plays), $instants,
parsed_plays AS (
    SELECT user_id, track_id, source_no, delivery_date, plays.listen_time AS delivered_time,
        instant AS listen_time, instant::DATE AS date,
        user_id IS NOT NULL AND track_id IS NOT NULL AND instant IS NOT NULL AS is_clean
    FROM plays LEFT JOIN instants ON plays.listen_time = text
),
clean_plays AS (SELECT * EXCLUDE (delivered_time, is_clean) FROM parsed_plays WHERE is_clean),
parsed_songs AS (
    SELECT *, try_cast(regexp_extract(COLUMNS('^(duration_ms|danceability|energy|valence)$'),
        '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE) AS "\1_number"
    FROM songs
),
timed_song_exports AS (
    SELECT *, try_cast(regexp_extract(duration_ms,
        '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1) AS DOUBLE) / 1000 AS seconds
    FROM song_exports
),
joined_plays AS (
    SELECT *, if(duration_ms IS NULL, 0, duration_ms_number / 1000) AS seconds
    FROM clean_plays LEFT JOIN users USING (user_id) LEFT JOIN parsed_songs USING (track_id)
),
genre_plays AS (
    SELECT * FROM clean_plays
    JOIN (SELECT DISTINCT track_id, track_genre FROM songs WHERE track_genre IS NOT NULL)
        USING (track_id)
),
timed_plays AS (
    SELECT clean_plays.*, coalesce(longest, 0) AS length FROM clean_plays
    LEFT JOIN (SELECT track_id, max(duration_ms_number) / 1000 AS longest
        FROM parsed_songs GROUP BY track_id) USING (track_id)
),
session_plays AS (
    SELECT *, 1 + count(*) FILTER (pause > INTERVAL 30 MINUTES)
        OVER (PARTITION BY user_id ORDER BY listen_time) AS session_no
    FROM (SELECT *, listen_time - lag(listen_time)
        OVER (PARTITION BY user_id ORDER BY listen_time) AS pause FROM timed_plays)
),
transitions AS (
    SELECT track_id, next_track_id, count(*) AS transition_count
    FROM (
        SELECT track_id, lead(track_id) OVER in_order AS next_track_id,
            lead(listen_time) OVER in_order - listen_time AS pause
        FROM (SELECT DISTINCT user_id, track_id, listen_time FROM clean_plays)
        WINDOW in_order AS (PARTITION BY user_id ORDER BY listen_time, track_id)
    )
    WHERE track_id <> next_track_id AND pause <= INTERVAL 30 MINUTES
    GROUP BY ALL
),
-- The daily KPIs per source, and over all sources where source_no is null.
scoped_plays AS (
    SELECT * FROM joined_plays UNION ALL SELECT * REPLACE (NULL AS source_no) FROM joined_plays
),
genre_days AS (
    SELECT source_no, date, track_genre, track_genre || '#' || date AS genre_date_key,
        count(*) AS listen_count, count(DISTINCT user_id) AS unique_listeners,
        sum(seconds) AS total_listening_seconds,
        sum(seconds) / count(DISTINCT user_id) FILTER (seconds IS NOT NULL)
            AS avg_listening_time_per_user,
        row_number() OVER (PARTITION BY source_no, date
            ORDER BY count(*) DESC, track_genre NULLS LAST)::INT AS rank
    FROM scoped_plays GROUP BY source_no, date, track_genre
),
song_charts AS (
    SELECT source_no, date, track_genre, track_id, track_name, count(*) AS song_listen_count,
        track_genre || '#' || date || '#' || track_id AS genre_date_song_key,
        row_number() OVER (PARTITION BY source_no, date, track_genre
            ORDER BY count(*) DESC, track_id, track_name NULLS LAST)::INT AS song_rank
    FROM scoped_plays GROUP BY source_no, date, track_genre, track_id, track_name
    QUALIFY song_rank <= 3
),
kpi_items AS (
    SELECT source_no, 'top_songs' AS kpi, date, track_genre, track_id, track_name,
        song_listen_count::DOUBLE AS value, song_rank AS rank, genre_date_song_key AS item_key
    FROM song_charts
    UNION ALL SELECT source_no, 'top_genres', date, track_genre, NULL, NULL,
        listen_count, rank, date || '#' || rank FROM genre_days WHERE rank <= 5
    UNION ALL SELECT source_no, 'genre_listen_count', date, track_genre, NULL, NULL,
        listen_count, rank, genre_date_key FROM genre_days
    UNION ALL SELECT source_no, 'unique_listeners', date, track_genre, NULL, NULL,
        unique_listeners, NULL, genre_date_key FROM genre_days
    UNION ALL SELECT source_no, 'total_listening_time', date, track_genre, NULL, NULL,
        total_listening_seconds, NULL, genre_date_key FROM genre_days
    UNION ALL SELECT source_no, 'avg_listening_time', date, track_genre, NULL, NULL,
        avg_listening_time_per_user, NULL, genre_date_key FROM genre_days
),
-- The required files of each delivery, and the required columns that their headers lack.
required_files AS (
    SELECT format('raw_data/streams{0}/streams{0}.csv', n) AS path, n::INT AS source_no,
        ['user_id', 'track_id', 'listen_time'] AS required FROM range(1, 4) AS sources(n)
    UNION ALL SELECT 'reference_data/users/users.csv', NULL, list(column_name) FROM (DESCRIBE users)
    UNION ALL SELECT 'reference_data/songs/songs.csv', NULL, list(column_name) FROM (DESCRIBE songs)
),
checked_files AS (
    SELECT delivery_date, path, source_no,
        regexp_extract_all(regexp_replace(coalesce(header, ''), '^\x{FEFF}', '') || ',',
            '("(?:[^"]|"")*"|[^,]*),', 1) AS names,
        list_sort([name FOR name IN required
            IF NOT list_has_any(names, [name, '"' || name || '"'])]) AS missing
    FROM landing_files JOIN required_files USING (path)
)
