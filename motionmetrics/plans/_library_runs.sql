-- Relative runs under the library settings.
-- uses: frame_speed, _library_vmax
WITH t AS (
    SELECT s.*, v.vmax_kmh,
           coalesce(s.speed_kmh IS NOT NULL AND v.low_confidence = false AND s.speed_kmh >= v.speed_threshold_kmh, false) AS hsr
    FROM frame_speed s LEFT JOIN _library_vmax v USING (player_id) WHERE s.player_id <> 'ball'
), q AS (
    SELECT *, frame_id - row_number() OVER (PARTITION BY game_id, player_id, period_id ORDER BY frame_id) AS isl
    FROM t WHERE hsr
), r AS (
    SELECT game_id, player_id, period_id, count(*) AS n_frames, max(speed_kmh) AS peak_speed_kmh,
           avg(speed_kmh) AS mean_speed_kmh, max(vmax_kmh) AS vmax_kmh
    FROM q GROUP BY game_id, player_id, period_id, isl
)
SELECT game_id, player_id, n_frames, n_frames / 25.0 AS duration_sec, peak_speed_kmh,
       peak_speed_kmh / vmax_kmh AS pct_of_vmax, mean_speed_kmh * n_frames / 25.0 / 3.6 AS distance_m
FROM r WHERE n_frames >= 25
