WITH $csv_views
SELECT feed, path, position, csv_columns.name AS column_name, count(text) AS filled,
    CASE count(text)
        WHEN 0 THEN 'string'
        WHEN count(try_cast(whole AS INT)) THEN 'int'
        WHEN count(whole) THEN 'bigint'
        WHEN count(number) THEN 'double'
        WHEN count(*) FILTER (lower(text) IN ('true', 'false')) THEN 'boolean'
        WHEN count(day) THEN 'date'
        WHEN count(instant) THEN 'timestamp'
        ELSE 'string'
    END AS inferred_type
FROM csv_columns LEFT JOIN csv_cells USING (feed, path, position)
GROUP BY feed, path, position, csv_columns.name
