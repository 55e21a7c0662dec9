-- Cohort runs per match and position group.
-- uses: cohort_runs
SELECT game_id, pos, count(*) AS total_runs, round(100 * avg(pct_of_vmax), 1) AS avg_pct_vmax,
       avg(peak_speed_kmh) AS avg_speed
FROM cohort_runs GROUP BY ALL
