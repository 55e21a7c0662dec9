-- Runs re-formed at each relative threshold from 60% to 95% of top speed.
-- uses: frame_speed, player_vmax
WITH f AS (
    SELECT s.*, v.vmax_kmh FROM frame_speed s JOIN player_vmax v USING (player_id)
    WHERE s.player_id <> 'ball' AND s.speed_kmh IS NOT NULL AND NOT v.low_confidence
), p AS (SELECT unnest(range(60, 100, 5)) AS pct),
q AS (
    SELECT p.pct, f.*, f.frame_id - row_number() OVER (
        PARTITION BY p.pct, f.game_id, f.player_id, f.period_id ORDER BY f.frame_id) AS isl
    FROM f JOIN p ON f.speed_kmh >= CAST(p.pct AS DOUBLE) / 100.0 * f.vmax_kmh
), r AS (
    SELECT pct, player_id, count(*) AS n, max(speed_kmh) AS peak, avg(speed_kmh) AS mean
    FROM q GROUP BY pct, game_id, player_id, period_id, isl HAVING count(*) >= 25
)
SELECT CAST(p.pct AS INTEGER) AS pct, count(r.n) AS n_runs, count(DISTINCT r.player_id) AS n_players,
       coalesce(sum(r.mean * r.n / 25.0 / 3.6), 0.0) AS total_distance_m, avg(r.peak) AS mean_peak_speed_kmh
FROM p LEFT JOIN r USING (pct) GROUP BY p.pct
