WITH $play_views,
spans AS (
    SELECT date_trunc('second', listen_time) AS start,
        start + to_seconds(ceil(greatest(length, 1))) AS stop
    FROM (SELECT DISTINCT user_id, track_id, listen_time, length FROM timed_plays)
),
changes AS (
    SELECT start AS peak_time, 1 AS change FROM spans
    UNION ALL SELECT stop, -1 FROM spans
    UNION ALL SELECT unnest(generate_series(start::DATE, stop::DATE, INTERVAL 1 DAY)), 0 FROM spans
),
levels AS (
    SELECT peak_time::DATE AS date,
        (sum(sum(change)) OVER (ORDER BY peak_time))::BIGINT AS peak_plays, peak_time
    FROM changes GROUP BY peak_time
)
SELECT * FROM levels WHERE peak_plays > 0
QUALIFY row_number() OVER (PARTITION BY date ORDER BY peak_plays DESC, peak_time) = 1
