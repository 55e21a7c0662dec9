-- Speed through each second of every relative run.
-- uses: silver_build
WITH q AS (
    SELECT *, frame_id - row_number() OVER (PARTITION BY game_id, player_id, period_id ORDER BY frame_id) AS isl
    FROM silver_build WHERE is_hsr_frame
), r AS (
    SELECT *, min(frame_id) OVER (PARTITION BY game_id, player_id, period_id, isl) AS start_frame_id,
           count(*) OVER (PARTITION BY game_id, player_id, period_id, isl) AS run_frames
    FROM q
)
SELECT game_id, player_id, period_id, start_frame_id,
       CAST(floor((frame_id - start_frame_id) / 25) AS INTEGER) AS second,
       count(*) AS n_frames, avg(speed_kmh) AS mean_speed_kmh, max(speed_kmh) AS peak_speed_kmh,
       min(speed_kmh) AS min_speed_kmh
FROM r WHERE run_frames >= 25 GROUP BY ALL
