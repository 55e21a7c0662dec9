-- Shares of high-speed frames under both definitions.
-- uses: silver_build, player_vmax
WITH c AS (
    SELECT count(*) AS n_frames, count(speed_kmh) AS n_speed_frames,
           count(*) FILTER (WHERE is_hsr_frame) AS n_relative,
           count(*) FILTER (WHERE speed_kmh >= 20) AS n_absolute
    FROM silver_build
)
SELECT n_frames, n_speed_frames, n_relative, n_absolute,
       CASE WHEN n_speed_frames <> 0 THEN 100.0 * n_relative / n_speed_frames END AS pct_relative,
       CASE WHEN n_speed_frames <> 0 THEN 100.0 * n_absolute / n_speed_frames END AS pct_absolute,
       CASE WHEN n_speed_frames <> 0 THEN 100.0 * n_relative / n_speed_frames - 100.0 * n_absolute / n_speed_frames END
           AS pct_difference,
       CASE WHEN n_frames <> 0 THEN 100.0 * n_relative / n_frames END AS hsr_share_all_frames,
       (SELECT count(*) FROM player_vmax WHERE low_confidence) AS n_low_confidence_players
FROM c
