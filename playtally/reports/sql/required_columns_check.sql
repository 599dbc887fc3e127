WITH $play_views
SELECT delivery_date, path, coalesce(array_to_string(missing, ','), '') AS missing_columns,
    len(missing)::INT AS missing_count, len(missing) = 0 AS passed
FROM checked_files
