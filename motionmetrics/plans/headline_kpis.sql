-- Headline figures of the default cohort.
-- uses: cohort_filter
SELECT count(*) AS n_players, avg(vmax_kmh) AS avg_vmax_kmh, avg(runs_per_game_dynamic) AS avg_runs_per_game,
       max(tournament_peak_speed_kmh) AS top_speed_kmh, count(*) FILTER (WHERE threshold_at_pct < 20) AS n_below_20,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE threshold_at_pct < 20) / count(*) ELSE 0.0 END
           AS pct_below_20,
       20 / 0.85 AS break_even_vmax_kmh
FROM cohort_filter
