WITH $play_views
SELECT date_trunc('week', date)::DATE AS week_start, track_genre, count(*) AS listen_count,
    avg(danceability_number) AS avg_danceability, avg(energy_number) AS avg_energy,
    avg(valence_number) AS avg_valence, avg(tempo) AS avg_tempo,
    avg(CASE lower(explicit) WHEN 'true' THEN 1 WHEN 'false' THEN 0 END) AS explicit_share
FROM joined_plays WHERE track_genre IS NOT NULL GROUP BY ALL
