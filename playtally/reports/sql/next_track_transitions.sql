WITH $play_views
SELECT track_id, row_number() OVER (PARTITION BY track_id
        ORDER BY transition_count DESC, next_track_id)::INT AS next_rank,
    next_track_id, transition_count,
    transition_count / sum(transition_count) OVER (PARTITION BY track_id) AS share
FROM transitions QUALIFY next_rank <= 5
