-- Cohort runs per round with runs per scheduled game.
-- uses: cohort_runs, match_metadata_export
WITH sched AS (SELECT round, count(*) AS n_games FROM match_metadata_export WHERE round IS NOT NULL GROUP BY round),
a AS (
    SELECT e.round, count(*) AS total_runs, round(100 * avg(c.pct_of_vmax), 1) AS avg_pct_vmax,
           avg(c.peak_speed_kmh) AS avg_peak_speed, avg(c.distance_m) AS avg_distance, avg(c.duration_sec) AS avg_duration
    FROM cohort_runs c LEFT JOIN match_metadata_export e USING (game_id) GROUP BY e.round
)
SELECT a.round, a.total_runs, a.avg_pct_vmax, a.avg_peak_speed, a.avg_distance, a.avg_duration, s.n_games,
       CASE WHEN s.n_games > 0 THEN round(a.total_runs / s.n_games, 1) END AS runs_per_game
FROM a LEFT JOIN sched s ON a.round = s.round
