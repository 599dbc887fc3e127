-- The lines of the three CSV feeds as headers and cells, with every reading of each cell.
csv_lines AS (
    SELECT feed, path, line_no, line,
        line_no = min(line_no) OVER (PARTITION BY feed, path) AS is_header,
        [nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(
                if(is_header, regexp_replace(line, '^\x{FEFF}', ''), line) || ',',
                '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM (SELECT 'plays' AS feed, * FROM plays_csv UNION ALL SELECT 'users', * FROM users_csv
        UNION ALL SELECT 'songs', * FROM songs_csv)
),
csv_columns AS (
    SELECT feed, path, fields AS names, unnest(fields) AS name,
        generate_subscripts(fields, 1)::INT AS position
    FROM csv_lines WHERE is_header
),
csv_texts AS (
    SELECT feed, path, line_no, names, name, position, fields[position] AS text
    FROM csv_lines JOIN csv_columns USING (feed, path) WHERE NOT is_header AND line <> ''
),
time_texts AS (SELECT DISTINCT text FROM csv_texts), $instants,
csv_cells AS (
    SELECT *, try_cast(regexp_extract(text, '^\s*([+-]?\d+)\s*$', 1) AS BIGINT) AS whole,
        try_cast(regexp_extract(text, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$', 1)
            AS DOUBLE) AS number,
        if(regexp_full_match(text, '\d{4}-\d\d-\d\d'), instant::DATE, NULL) AS day
    FROM csv_texts LEFT JOIN instants USING (text)
),
csv_records AS (
    SELECT feed, path, names,
        list({text: text, whole: whole, number: number, day: day, instant: instant}
            ORDER BY position) AS cell
    FROM csv_cells GROUP BY feed, path, line_no, names
),
csv_plays AS (
    SELECT path, cell[list_position(names, 'user_id')].whole AS user_id,
        cell[list_position(names, 'track_id')].text AS track_id,
        cell[list_position(names, 'listen_time')].instant AS listen_time
    FROM csv_records
    WHERE feed = 'plays' AND list_has_all(names, ['user_id', 'track_id', 'listen_time'])
),
csv_users AS (
    SELECT path, cell[1].whole AS user_id, cell[2].text AS user_name,
        try_cast(cell[3].whole AS INT) AS user_age, cell[4].text AS user_country,
        cell[5].day AS created_at
    FROM csv_records
    WHERE feed = 'users' AND names = (SELECT list(column_name) FROM (DESCRIBE users))
),
csv_songs AS (
    SELECT path, cell[1].whole AS id, cell[2].text AS track_id, cell[3].text AS artists,
        cell[4].text AS album_name, cell[5].text AS track_name, cell[6].text AS popularity,
        cell[7].text AS duration_ms, cell[8].text AS explicit, cell[9].text AS danceability,
        cell[10].text AS energy, cell[11].text AS key, cell[12].text AS loudness,
        cell[13].text AS mode, cell[14].text AS speechiness, cell[15].text AS acousticness,
        cell[16].number AS instrumentalness, cell[17].text AS liveness, cell[18].text AS valence,
        cell[19].number AS tempo, cell[20].number AS time_signature, cell[21].text AS track_genre
    FROM csv_records
    WHERE feed = 'songs' AND names = (SELECT list(column_name) FROM (DESCRIBE songs))
)
