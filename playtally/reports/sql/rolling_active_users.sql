WITH $play_views
SELECT days.date, count(DISTINCT user_id) FILTER (seen.date = days.date) AS active_1d,
    count(DISTINCT user_id) FILTER (seen.date > days.date - 7) AS active_7d,
    count(DISTINCT user_id) AS active_28d, active_1d / active_28d AS stickiness
FROM (SELECT DISTINCT date FROM clean_plays) AS days
JOIN (SELECT DISTINCT user_id, date FROM clean_plays) AS seen
    ON seen.date BETWEEN days.date - 27 AND days.date
GROUP BY days.date
