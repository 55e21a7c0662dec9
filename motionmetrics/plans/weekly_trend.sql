-- Qualifying runs per matchweek and round.
-- uses: gold_build, match_metadata_export
SELECT e.week, e.round, count(*) AS total_runs, count(DISTINCT g.game_id) AS n_games,
       avg(g.peak_speed_kmh) AS avg_peak_speed, round(100 * avg(g.pct_of_vmax), 1) AS avg_pct_vmax,
       round(count(*) / count(DISTINCT g.game_id), 1) AS runs_per_game
FROM gold_build g LEFT JOIN match_metadata_export e USING (game_id)
WHERE g.pct_of_vmax >= 0.85 GROUP BY e.week, e.round
