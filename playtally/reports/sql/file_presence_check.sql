WITH $play_views
SELECT delivery_date, path, arrived_at IS NOT NULL AS present,
    bool_and(arrived_at IS NOT NULL) OVER (PARTITION BY delivery_date) AS delivery_complete
FROM (SELECT DISTINCT delivery_date, unnest((SELECT list(path) FROM required_files)) AS path
    FROM landing_files)
LEFT JOIN landing_files USING (delivery_date, path)
