WITH $play_views,
active AS (SELECT DISTINCT user_id, date_trunc('week', date)::DATE AS week_start FROM clean_plays),
compared AS (
    SELECT week_start, user_id, is_active, was_active,
        week_start = min(week_start) OVER (PARTITION BY user_id) AS is_first
    FROM (SELECT *, true AS is_active FROM active)
    FULL JOIN (SELECT user_id, week_start + 7 AS week_start, true AS was_active FROM active)
        USING (user_id, week_start)
)
SELECT week_start, count(is_active) AS active_listeners,
    count(*) FILTER (is_first) AS new_listeners,
    count(*) FILTER (is_active AND was_active) AS retained_listeners,
    count(*) FILTER (was_active IS NULL AND NOT is_first) AS returned_listeners,
    count(*) FILTER (is_active IS NULL) AS lapsed_listeners
FROM compared GROUP BY week_start HAVING active_listeners > 0
