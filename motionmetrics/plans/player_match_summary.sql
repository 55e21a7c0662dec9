-- Per player and match: tracked time, top speed, runs under both rules and runs per 90 minutes.
-- uses: frame_speed, player_vmax, relative_runs, absolute_runs
WITH t AS (
    SELECT game_id, player_id, count(*) AS n_speed_frames, max(speed_kmh) AS peak_speed_kmh
    FROM frame_speed WHERE player_id <> 'ball' AND speed_kmh IS NOT NULL GROUP BY ALL
), rel AS (
    SELECT game_id, player_id, count(*) AS n, sum(distance_m) AS dist, avg(pct_of_vmax) AS pct FROM relative_runs GROUP BY ALL
), ab AS (SELECT game_id, player_id, count(*) AS n FROM absolute_runs GROUP BY ALL)
SELECT t.game_id, t.player_id, t.n_speed_frames, t.n_speed_frames / 1500.0 AS minutes_tracked, t.peak_speed_kmh,
       coalesce(rel.n, 0) AS runs_relative, coalesce(ab.n, 0) AS runs_absolute, coalesce(rel.dist, 0.0) AS hsr_distance_m,
       rel.pct AS mean_pct_of_vmax, coalesce(rel.n, 0) / (t.n_speed_frames / 1500.0) * 90.0 AS runs_per_90,
       v.vmax_kmh, v.low_confidence
FROM t LEFT JOIN rel USING (game_id, player_id) LEFT JOIN ab USING (game_id, player_id)
LEFT JOIN player_vmax v USING (player_id)
