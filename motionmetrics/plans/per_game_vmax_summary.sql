-- Library workflow with top speed per game, summarised per player.
-- uses: frame_speed
WITH v AS (
    SELECT player_id, game_id, quantile_cont(speed_kmh, 0.995) AS vmax_kmh, count(*) < 250 AS low_confidence,
           quantile_cont(speed_kmh, 0.995) * 0.75 AS thr
    FROM frame_speed WHERE player_id <> 'ball' AND speed_kmh IS NOT NULL GROUP BY player_id, game_id
), t AS (
    SELECT s.*, v.vmax_kmh,
           coalesce(s.speed_kmh IS NOT NULL AND v.low_confidence = false AND s.speed_kmh >= v.thr, false) AS hsr
    FROM frame_speed s LEFT JOIN v USING (player_id, game_id) WHERE s.player_id <> 'ball'
), q AS (
    SELECT *, frame_id - row_number() OVER (PARTITION BY game_id, player_id, period_id ORDER BY frame_id) AS isl
    FROM t WHERE hsr
), r AS (
    SELECT game_id, player_id, count(*) AS n, max(speed_kmh) AS peak, avg(speed_kmh) AS mean, max(vmax_kmh) AS vmax
    FROM q GROUP BY game_id, player_id, period_id, isl HAVING count(*) >= 25
), pv AS (
    SELECT player_id, max(vmax_kmh) FILTER (WHERE NOT low_confidence) AS vmax_kmh, bool_and(low_confidence) AS low_confidence
    FROM v GROUP BY player_id
)
SELECT r.player_id, count(*) AS total_runs, sum(mean * n / 25.0 / 3.6) AS total_distance_m,
       avg(n / 25.0) AS mean_duration_sec, avg(peak / vmax) AS mean_pct_of_vmax, avg(peak) AS mean_peak_speed_kmh,
       count(DISTINCT game_id) AS n_games, count(*) / count(DISTINCT game_id) AS runs_per_game,
       any_value(pv.vmax_kmh) AS vmax_kmh, any_value(pv.low_confidence) AS low_confidence
FROM r LEFT JOIN pv USING (player_id) GROUP BY r.player_id
