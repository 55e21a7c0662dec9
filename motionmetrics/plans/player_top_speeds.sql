-- Mean of each player's 5, 10 and 25 fastest frames.
-- uses: frame_speed
WITH s AS (
    SELECT player_id, speed_kmh,
           row_number() OVER (PARTITION BY player_id ORDER BY speed_kmh DESC) AS rk,
           count(*) OVER (PARTITION BY player_id) AS n
    FROM frame_speed WHERE player_id <> 'ball' AND speed_kmh IS NOT NULL
)
SELECT player_id, any_value(n) AS n_speeds,
       CASE WHEN any_value(n) >= 5 THEN avg(speed_kmh) FILTER (WHERE rk <= 5) END AS top5_mean,
       CASE WHEN any_value(n) >= 10 THEN avg(speed_kmh) FILTER (WHERE rk <= 10) END AS top10_mean,
       CASE WHEN any_value(n) >= 25 THEN avg(speed_kmh) FILTER (WHERE rk <= 25) END AS top25_mean
FROM s GROUP BY player_id
