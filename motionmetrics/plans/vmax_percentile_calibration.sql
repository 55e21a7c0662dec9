-- Top-speed estimates at the 99.5th and 99.9th percentiles across trusted players.
-- uses: frame_speed
WITH s AS (SELECT player_id, speed_kmh FROM frame_speed WHERE player_id <> 'ball' AND speed_kmh IS NOT NULL),
v AS (
    SELECT 99.5::DOUBLE AS percentile, player_id, quantile_cont(speed_kmh, 0.995) AS vmax, count(*) AS n FROM s GROUP BY player_id
    UNION ALL
    SELECT 99.9::DOUBLE, player_id, quantile_cont(speed_kmh, 0.999), count(*) FROM s GROUP BY player_id
)
SELECT percentile, count(*) AS n_players, median(vmax) AS median_vmax_kmh, min(vmax) AS min_vmax_kmh,
       max(vmax) AS max_vmax_kmh, count(*) FILTER (WHERE vmax < 20) AS n_below_20
FROM v WHERE n >= 250 GROUP BY percentile
