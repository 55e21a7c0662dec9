-- Relative-run summary per trusted player with runs, rounded for display.
-- uses: relative_runs, player_vmax, player_lookup
WITH a AS (
    SELECT player_id, count(DISTINCT game_id) AS games_appeared, count(*) AS total_runs,
           sum(distance_m) AS dist, avg(duration_sec) AS dur, avg(pct_of_vmax) AS pct,
           max(peak_speed_kmh) AS peak_max, avg(peak_speed_kmh) AS peak_mean
    FROM relative_runs GROUP BY player_id
)
SELECT a.player_id, p.player_name, p.team_name, p.team_short, p.position, p.jersey_number, p.is_starter,
       round(v.vmax_kmh, 2) AS vmax_kmh, round(v.speed_threshold_kmh, 2) AS threshold_kmh, v.low_confidence,
       a.games_appeared, a.total_runs, round(a.total_runs / a.games_appeared, 2) AS runs_per_game,
       round(a.dist, 1) AS total_hsr_distance_m, round(a.dist / a.games_appeared, 1) AS hsr_distance_per_game_m,
       round(a.dur, 2) AS mean_duration_sec, round(100.0 * a.pct, 1) AS mean_pct_of_vmax_pct,
       round(a.peak_max, 2) AS tournament_peak_speed_kmh, round(a.peak_mean, 2) AS mean_peak_speed_kmh
FROM a JOIN player_vmax v USING (player_id) LEFT JOIN player_lookup p USING (player_id)
WHERE NOT v.low_confidence
