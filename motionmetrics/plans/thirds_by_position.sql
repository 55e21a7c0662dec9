-- Relative runs by start third (edges to the upper third) and raw position.
-- uses: gold_build
SELECT CASE WHEN start_x < -17.5 THEN 'Defensive third' WHEN start_x < 17.5 THEN 'Middle third'
            ELSE 'Attacking third' END AS pitch_zone,
       position, count(*) AS n_runs, round(avg(peak_speed_kmh), 2) AS avg_peak_speed_kmh,
       round(100 * avg(pct_of_vmax), 1) AS avg_pct_of_vmax, round(avg(distance_m), 1) AS avg_distance_m,
       round(avg(duration_sec), 2) AS avg_duration_sec
FROM gold_build GROUP BY ALL
