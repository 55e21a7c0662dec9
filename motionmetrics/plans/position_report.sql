-- Per raw position code: players and average summary figures.
-- uses: player_summary_mart
SELECT position, count(*) AS n_players, avg(runs_per_game) AS avg_runs_per_game, avg(vmax_kmh) AS avg_vmax_kmh,
       avg(threshold_kmh) AS avg_threshold_kmh, avg(hsr_distance_per_game_m) AS avg_hsr_distance_per_game_m,
       avg(mean_pct_of_vmax_pct) AS avg_mean_pct_of_vmax_pct
FROM player_summary_mart GROUP BY position
