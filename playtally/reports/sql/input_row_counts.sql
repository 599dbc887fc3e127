SELECT 'users' AS input_name, count(*) AS row_count FROM users
UNION ALL SELECT 'songs', count(*) FROM songs
UNION ALL SELECT 'streams' || source_no, count(*) FROM plays GROUP BY source_no
