-- 3x3 start grid of cohort runs, every cell present.
-- uses: cohort_runs
WITH b AS (
    SELECT (CASE WHEN start_y > -11.33 THEN 1 ELSE 0 END + CASE WHEN start_y > 11.33 THEN 1 ELSE 0 END) AS zone_row,
           (CASE WHEN start_x > -17.5 THEN 1 ELSE 0 END + CASE WHEN start_x > 17.5 THEN 1 ELSE 0 END) AS zone_col,
           peak_speed_kmh
    FROM cohort_runs
), cells AS (
    SELECT r AS zone_row, c AS zone_col FROM range(3) t1(r), range(3) t2(c)
), g AS (
    SELECT cells.zone_row, cells.zone_col, count(b.peak_speed_kmh) AS n_runs, avg(b.peak_speed_kmh) AS peak
    FROM cells LEFT JOIN b USING (zone_row, zone_col) GROUP BY ALL
)
SELECT CAST(zone_row AS INTEGER) AS zone_row, CAST(zone_col AS INTEGER) AS zone_col, n_runs,
       CASE WHEN sum(n_runs) OVER () > 0 THEN 100.0 * n_runs / sum(n_runs) OVER () ELSE 0.0 END AS pct_of_total,
       coalesce(peak, 0.0) AS avg_peak_speed_kmh,
       CASE WHEN max(n_runs) OVER () > 0 THEN n_runs / max(n_runs) OVER () ELSE 0.0 END AS intensity
FROM g
