WITH $play_views,
chart AS (
    SELECT date_trunc('week', date)::DATE AS week_start,
        row_number() OVER (PARTITION BY week_start ORDER BY count(*) DESC, track_id)::INT
            AS position,
        track_id, count(*) AS listen_count
    FROM clean_plays GROUP BY week_start, track_id QUALIFY position <= 100
)
SELECT chart.*, min(past.position) FILTER (past.week_start = chart.week_start - 7)
        AS previous_position,
    min(past.position) AS peak_position, count(*) AS weeks_on_chart
FROM chart JOIN chart AS past
    ON past.track_id = chart.track_id AND past.week_start <= chart.week_start
GROUP BY ALL
