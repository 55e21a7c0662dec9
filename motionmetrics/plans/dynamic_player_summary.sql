-- Per summarised player, figures recounted from the 85% qualifying runs.
-- uses: player_summary_mart, gold_build
WITH q AS (
    SELECT player_id, count(*) AS n, count(DISTINCT game_id) AS games, avg(pct_of_vmax) AS pct,
           avg(duration_sec) AS dur, sum(distance_m) AS dist, avg(peak_speed_kmh) AS peak
    FROM gold_build WHERE pct_of_vmax >= 0.85 GROUP BY player_id
)
SELECT m.player_id, coalesce(q.n, 0) AS total_runs_dynamic, q.games AS games_with_runs,
       round(coalesce(q.n, 0) / greatest(coalesce(q.games, 1), 1), 2) AS runs_per_game_dynamic,
       round(100 * q.pct, 1) AS mean_pct_dynamic, q.dur AS mean_duration_dynamic, q.dist AS total_distance_dynamic,
       coalesce(q.peak, 0.0) AS mean_peak_dynamic, m.vmax_kmh * 0.85 AS threshold_at_pct
FROM player_summary_mart m LEFT JOIN q USING (player_id)
