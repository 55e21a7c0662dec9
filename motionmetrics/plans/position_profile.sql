-- Per position group in the cohort.
-- uses: cohort_filter
SELECT pos, avg(runs_per_game_dynamic) AS avg_runs_per_game, avg(vmax_kmh) AS avg_vmax, avg(threshold_kmh) AS avg_threshold,
       avg(hsr_distance_per_game_m) AS avg_distance, avg(mean_pct_of_vmax_pct) AS avg_intensity,
       avg(tournament_peak_speed_kmh) AS avg_peak_speed, count(*) AS n_players
FROM cohort_filter GROUP BY pos
