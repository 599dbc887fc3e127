WITH $play_views
SELECT delivery_date, path, regexp_replace(path, '^raw_data/', 'archived_data/') AS archived_path,
    coalesce(delivered, 0) AS play_rows
FROM landing_files LEFT JOIN required_files USING (path)
LEFT JOIN (SELECT delivery_date, source_no, count(*) AS delivered FROM plays GROUP BY ALL)
    USING (delivery_date, source_no)
WHERE starts_with(path, 'raw_data/')
