WITH $play_views,
raw AS (
    SELECT delivery_date, source_no, count(*) AS raw_rows,
        count(*) FILTER (NOT is_clean) AS dropped_rows, count(*) FILTER (is_clean) AS clean_rows,
        count(*) FILTER (is_clean AND NOT EXISTS (FROM users WHERE user_id = p.user_id))
            AS no_user_rows,
        count(*) FILTER (is_clean AND NOT EXISTS (FROM songs WHERE track_id = p.track_id))
            AS no_song_rows
    FROM parsed_plays AS p GROUP BY delivery_date, source_no
),
processed AS (SELECT delivery_date, source_no, count(*) AS joined FROM joined_plays GROUP BY ALL)
SELECT raw.*, coalesce(joined, 0) - clean_rows AS added_rows, coalesce(joined, 0) AS processed_rows
FROM raw LEFT JOIN processed USING (delivery_date, source_no)
