WITH RECURSIVE $play_views,
tracks AS (
    SELECT track_id, sum(entering)::BIGINT AS in_transitions,
        sum(leaving)::BIGINT AS out_transitions, count(*) OVER () AS n
    FROM (SELECT track_id, 0 AS entering, transition_count AS leaving FROM transitions
        UNION ALL SELECT next_track_id, transition_count, 0 FROM transitions)
    GROUP BY track_id
),
scores AS (
    SELECT 0 AS step, track_id, 1 / n AS score FROM tracks
    UNION ALL
    SELECT step + 1, track_id, 0.15 / n
        + 0.85 * (coalesce(received, 0) + sum(if(out_transitions = 0, score, 0)) OVER () / n)
    FROM scores JOIN tracks USING (track_id)
    LEFT JOIN (
        SELECT next_track_id AS track_id,
            sum(score * transition_count / out_transitions) AS received
        FROM scores JOIN tracks USING (track_id) JOIN transitions USING (track_id)
        GROUP BY next_track_id
    ) USING (track_id)
    WHERE step < 20
)
SELECT track_id, score, in_transitions, out_transitions
FROM scores JOIN tracks USING (track_id) WHERE step = 20
