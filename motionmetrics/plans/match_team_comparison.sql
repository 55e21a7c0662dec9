-- Cohort runs per match and team.
-- uses: cohort_runs
SELECT game_id, team_short, count(*) AS total_runs, sum(distance_m) AS total_dist,
       avg(peak_speed_kmh) AS avg_speed, max(peak_speed_kmh) AS peak_speed,
       round(100 * avg(pct_of_vmax), 1) AS avg_pct_vmax, count(DISTINCT player_id) AS n_players
FROM cohort_runs GROUP BY ALL
