-- The cohort rounded for display, intensity capped at 100.
-- uses: cohort_filter
SELECT player_id, player_name, team_name, pos, pos_detail, games_appeared, round(vmax_kmh, 1) AS vmax_kmh,
       round(threshold_at_pct, 1) AS threshold_at_pct, total_runs_dynamic, runs_per_game_dynamic,
       round(hsr_distance_per_game_m, 0) AS hsr_distance_per_game_m, round(mean_peak_dynamic, 1) AS mean_peak_dynamic,
       least(mean_pct_of_vmax_pct, 100) AS mean_pct_of_vmax_pct,
       round(tournament_peak_speed_kmh, 1) AS tournament_peak_speed_kmh
FROM cohort_filter
