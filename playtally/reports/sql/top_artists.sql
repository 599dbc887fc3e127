WITH $play_views,
credits AS (
    SELECT DISTINCT track_id, trim(unnest(string_split(artists, ';')), ' ') AS artist FROM songs
)
SELECT date,
    row_number() OVER (PARTITION BY date ORDER BY count(*) DESC, artist)::INT AS artist_rank,
    artist, count(*) AS listen_count, count(DISTINCT user_id) AS unique_listeners
FROM clean_plays JOIN credits USING (track_id) WHERE artist <> ''
GROUP BY date, artist QUALIFY artist_rank <= 10
