WITH RECURSIVE $play_views,
titles AS (
    SELECT DISTINCT track_id, nullif(lower(trim(artists, ' ')), '') AS artists,
        nullif(lower(trim(track_name, ' ')), '') AS name
    FROM songs WHERE track_id IS NOT NULL
),
related AS (
    SELECT track_id, track_id AS kin FROM titles
    UNION
    SELECT related.track_id, other.track_id
    FROM related JOIN titles ON titles.track_id = kin JOIN titles AS other USING (artists, name)
)
SELECT track_id, min(kin) AS family_id, count(*) AS family_size,
    coalesce(sum(plays), 0)::BIGINT AS family_plays
FROM related
LEFT JOIN (SELECT track_id AS kin, count(*) AS plays FROM clean_plays GROUP BY ALL) USING (kin)
GROUP BY track_id
