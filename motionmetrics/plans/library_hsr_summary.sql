-- Per-player summary of the library workflow.
-- uses: _library_runs, _library_vmax
SELECT r.player_id, count(*) AS total_runs, sum(distance_m) AS total_distance_m,
       avg(duration_sec) AS mean_duration_sec, avg(pct_of_vmax) AS mean_pct_of_vmax,
       avg(peak_speed_kmh) AS mean_peak_speed_kmh, count(DISTINCT game_id) AS n_games,
       count(*) / count(DISTINCT game_id) AS runs_per_game,
       any_value(v.vmax_kmh) AS vmax_kmh, any_value(v.low_confidence) AS low_confidence
FROM _library_runs r LEFT JOIN _library_vmax v USING (player_id)
GROUP BY r.player_id
