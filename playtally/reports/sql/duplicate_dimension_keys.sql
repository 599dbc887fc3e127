WITH listings AS (SELECT * EXCLUDE (id) FROM songs)
SELECT 'users' AS table_name, user_id::VARCHAR AS key_value, count(*) AS row_count,
    count(DISTINCT users) AS variant_count
FROM users WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1
UNION ALL
SELECT 'songs', track_id, count(*), count(DISTINCT listings)
FROM listings WHERE track_id IS NOT NULL GROUP BY track_id HAVING count(*) > 1
