-- Relative runs per start third, right-closed, inside (-53, 53].
-- uses: gold_build
SELECT CASE WHEN start_x <= -17.5 THEN 'Defensive third' WHEN start_x <= 17.5 THEN 'Middle third'
            ELSE 'Attacking third' END AS pitch_zone,
       count(*) AS n_runs, avg(peak_speed_kmh) AS avg_speed, 100 * avg(pct_of_vmax) AS avg_pct_of_vmax,
       avg(distance_m) AS avg_distance, avg(duration_sec) AS avg_duration
FROM gold_build WHERE start_x > -53 AND start_x <= 53 GROUP BY ALL
