WITH $play_views
SELECT delivery_date, source_no, if(len(missing) = 0, 'processed', 'skipped') AS status,
    count(is_clean) AS delivered_rows, count(*) FILTER (is_clean AND len(missing) = 0) AS kept_rows
FROM checked_files LEFT JOIN parsed_plays USING (delivery_date, source_no)
WHERE source_no IS NOT NULL GROUP BY ALL
