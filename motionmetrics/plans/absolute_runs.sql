-- Maximal consecutive stretches at or above 20 km/h, at least 25 frames long.
-- uses: frame_speed
WITH q AS (
    SELECT *, frame_id - row_number() OVER (PARTITION BY game_id, player_id, period_id ORDER BY frame_id) AS isl
    FROM frame_speed WHERE player_id <> 'ball' AND speed_kmh >= 20
), r AS (
    SELECT game_id, player_id, period_id, min(frame_id) AS start_frame_id, max(frame_id) AS end_frame_id,
           count(*) AS n_frames, max(speed_kmh) AS peak_speed_kmh, avg(speed_kmh) AS mean_speed_kmh,
           arg_min(x, frame_id) AS start_x, arg_min(y, frame_id) AS start_y,
           arg_max(x, frame_id) AS end_x, arg_max(y, frame_id) AS end_y
    FROM q GROUP BY game_id, player_id, period_id, isl
)
SELECT game_id, player_id, period_id, start_frame_id, end_frame_id, n_frames,
       n_frames / 25.0 AS duration_sec, peak_speed_kmh, mean_speed_kmh, NULL::DOUBLE AS vmax_kmh,
       NULL::DOUBLE AS pct_of_vmax, mean_speed_kmh * n_frames / 25.0 / 3.6 AS distance_m,
       start_x, start_y, end_x, end_y
FROM r WHERE n_frames >= 25
