WITH $play_views,
days AS (SELECT DISTINCT user_id, date FROM clean_plays),
starts AS (
    SELECT user_id, date AS start FROM (FROM days EXCEPT SELECT user_id, date + 1 FROM days)
),
streaks AS (
    SELECT days.user_id, start, count(*)::INT AS length, max(date) AS finish
    FROM days ASOF JOIN starts ON days.user_id = starts.user_id AND date >= start GROUP BY ALL
)
SELECT user_id, count(*) AS streak_count, max(length) AS longest_days,
    first(start ORDER BY length DESC, start) AS longest_start,
    max(if(finish = (SELECT max(date) FROM days), length, 0)) AS current_days
FROM streaks GROUP BY user_id
