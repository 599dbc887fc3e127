WITH $play_views,
closed AS (
    SELECT user_id, true AS is_closed FROM user_exports GROUP BY user_id
    HAVING max(export_date) < (SELECT max(export_date) FROM user_exports)
),
stored AS (
    SELECT 'processed' AS store, date, user_id FROM joined_plays
    UNION ALL SELECT 'archive', delivery_date, user_id FROM plays
)
SELECT store, date, count(*) AS rows_before, count(is_closed) AS erased_rows,
    count(DISTINCT user_id) FILTER (is_closed) AS erased_accounts,
    rows_before - erased_rows AS rows_after
FROM stored LEFT JOIN closed USING (user_id) GROUP BY store, date
