WITH $play_views,
members AS (
    SELECT user_id, date_trunc('week', min(created_at))::DATE AS cohort_week,
        count(*) OVER (PARTITION BY cohort_week) AS cohort_size
    FROM users WHERE user_id IS NOT NULL AND created_at IS NOT NULL GROUP BY user_id
)
SELECT cohort_week, ((date - cohort_week) // 7)::INT AS week_offset, cohort_size,
    count(DISTINCT user_id) AS active_users, active_users / cohort_size AS retention
FROM clean_plays JOIN members USING (user_id) WHERE date >= cohort_week GROUP BY 1, 2, 3
