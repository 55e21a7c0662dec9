-- 6x5 start grid of each player's qualifying runs.
-- uses: gold_build
WITH q AS (SELECT * FROM gold_build WHERE pct_of_vmax >= 0.85), b AS (
    SELECT player_id,
           (CASE WHEN start_y > -20.4 THEN 1 ELSE 0 END + CASE WHEN start_y > -6.8 THEN 1 ELSE 0 END
            + CASE WHEN start_y > 6.8 THEN 1 ELSE 0 END + CASE WHEN start_y > 20.4 THEN 1 ELSE 0 END) AS zone_row,
           (CASE WHEN start_x > -35 THEN 1 ELSE 0 END + CASE WHEN start_x > -17.5 THEN 1 ELSE 0 END
            + CASE WHEN start_x > 0 THEN 1 ELSE 0 END + CASE WHEN start_x > 17.5 THEN 1 ELSE 0 END
            + CASE WHEN start_x > 35 THEN 1 ELSE 0 END) AS zone_col,
           peak_speed_kmh
    FROM q
), cells AS (
    SELECT p.player_id, r AS zone_row, c AS zone_col FROM (SELECT DISTINCT player_id FROM b) p, range(5) t1(r), range(6) t2(c)
), agg AS (
    SELECT cells.player_id, cells.zone_row, cells.zone_col, count(b.peak_speed_kmh) AS n_runs,
           sum(b.peak_speed_kmh) AS peak_sum
    FROM cells LEFT JOIN b USING (player_id, zone_row, zone_col) GROUP BY ALL
)
SELECT player_id, CAST(zone_row AS INTEGER) AS zone_row, CAST(zone_col AS INTEGER) AS zone_col, n_runs,
       100.0 * n_runs / sum(n_runs) OVER (PARTITION BY player_id) AS pct_of_total,
       coalesce(peak_sum, 0.0) AS peak_speed_sum,
       n_runs / max(n_runs) OVER (PARTITION BY player_id) AS intensity
FROM agg
