-- Pooled 99.9th-percentile top speed per player (linear interpolation).
-- uses: frame_speed
WITH speeds AS (
    SELECT player_id, speed_kmh FROM frame_speed WHERE player_id <> 'ball' AND speed_kmh IS NOT NULL
)
SELECT player_id,
       quantile_cont(speed_kmh, 0.999) AS vmax_kmh,
       count(*) AS frame_count,
       count(*) < 250 AS low_confidence,
       quantile_cont(speed_kmh, 0.999) * 0.8 AS speed_threshold_kmh
FROM speeds GROUP BY player_id
