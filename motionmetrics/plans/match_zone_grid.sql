-- 3x3 start grid of cohort runs per match.
-- uses: cohort_runs
WITH b AS (
    SELECT game_id,
           (CASE WHEN start_y > -11.33 THEN 1 ELSE 0 END + CASE WHEN start_y > 11.33 THEN 1 ELSE 0 END) AS zone_row,
           (CASE WHEN start_x > -17.5 THEN 1 ELSE 0 END + CASE WHEN start_x > 17.5 THEN 1 ELSE 0 END) AS zone_col,
           peak_speed_kmh
    FROM cohort_runs
), cells AS (
    SELECT g.game_id, r AS zone_row, c AS zone_col FROM (SELECT DISTINCT game_id FROM b) g, range(3) t1(r), range(3) t2(c)
), agg AS (
    SELECT cells.game_id, cells.zone_row, cells.zone_col, count(b.peak_speed_kmh) AS n_runs, avg(b.peak_speed_kmh) AS peak
    FROM cells LEFT JOIN b USING (game_id, zone_row, zone_col) GROUP BY ALL
)
SELECT game_id, CAST(zone_row AS INTEGER) AS zone_row, CAST(zone_col AS INTEGER) AS zone_col, n_runs,
       100.0 * n_runs / sum(n_runs) OVER (PARTITION BY game_id) AS pct_of_total,
       coalesce(peak, 0.0) AS avg_peak_speed_kmh,
       n_runs / max(n_runs) OVER (PARTITION BY game_id) AS intensity
FROM agg
