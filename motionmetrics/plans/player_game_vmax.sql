-- 99.9th-percentile top speed per player and game.
-- uses: frame_speed
SELECT player_id, game_id,
       quantile_cont(speed_kmh, 0.999) AS vmax_kmh,
       count(*) AS frame_count,
       count(*) < 250 AS low_confidence,
       quantile_cont(speed_kmh, 0.999) * 0.8 AS speed_threshold_kmh
FROM frame_speed WHERE player_id <> 'ball' AND speed_kmh IS NOT NULL
GROUP BY player_id, game_id
