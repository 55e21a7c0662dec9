-- Per player and match: metres covered in total and in each speed band.
-- uses: frame_speed
WITH s AS (
    SELECT game_id, player_id, speed_kmh, speed_kmh / 3.6 / 25.0 AS m
    FROM frame_speed WHERE player_id <> 'ball' AND speed_kmh IS NOT NULL
)
SELECT game_id, player_id, sum(m) AS total_distance_m,
       coalesce(sum(m) FILTER (WHERE speed_kmh < 7), 0.0) AS distance_under_7_m,
       coalesce(sum(m) FILTER (WHERE speed_kmh >= 7 AND speed_kmh < 15), 0.0) AS distance_7_15_m,
       coalesce(sum(m) FILTER (WHERE speed_kmh >= 15 AND speed_kmh < 20), 0.0) AS distance_15_20_m,
       coalesce(sum(m) FILTER (WHERE speed_kmh >= 20 AND speed_kmh < 25), 0.0) AS distance_20_25_m,
       coalesce(sum(m) FILTER (WHERE speed_kmh >= 25), 0.0) AS distance_over_25_m
FROM s GROUP BY game_id, player_id
