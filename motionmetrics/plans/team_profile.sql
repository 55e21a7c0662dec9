-- Per team in the cohort, the 16 teams covering most distance.
-- uses: cohort_filter
SELECT team_name, team_short, avg(runs_per_game_dynamic) AS avg_runs_per_game, sum(total_runs_dynamic) AS total_team_runs,
       avg(vmax_kmh) AS avg_vmax, avg(tournament_peak_speed_kmh) AS avg_peak_speed,
       avg(hsr_distance_per_game_m) AS avg_hsr_distance, avg(mean_pct_of_vmax_pct) AS avg_intensity, count(*) AS n_players
FROM cohort_filter GROUP BY team_name, team_short
ORDER BY avg_hsr_distance DESC NULLS LAST, team_short LIMIT 16
