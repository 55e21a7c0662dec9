-- Pooled 99.5th-percentile top speed with the 75% threshold (library settings).
-- uses: frame_speed
SELECT player_id, quantile_cont(speed_kmh, 0.995) AS vmax_kmh, count(*) AS frame_count,
       count(*) < 250 AS low_confidence, quantile_cont(speed_kmh, 0.995) * 0.75 AS speed_threshold_kmh
FROM frame_speed WHERE player_id <> 'ball' AND speed_kmh IS NOT NULL GROUP BY player_id
