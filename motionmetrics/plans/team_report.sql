-- Per team: players, runs and average summary figures.
-- uses: player_summary_mart
SELECT team_name, count(*) AS n_players, sum(total_runs) AS total_runs, avg(runs_per_game) AS avg_runs_per_game,
       avg(vmax_kmh) AS avg_vmax_kmh, avg(hsr_distance_per_game_m) AS avg_hsr_distance_per_game_m,
       avg(tournament_peak_speed_kmh) AS avg_tournament_peak_speed_kmh
FROM player_summary_mart GROUP BY team_name
