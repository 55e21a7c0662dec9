-- Flat-rule runs per player with periods ignored.
-- uses: frame_speed
WITH q AS (
    SELECT *, frame_id - row_number() OVER (PARTITION BY game_id, player_id ORDER BY frame_id) AS isl
    FROM frame_speed WHERE player_id <> 'ball' AND speed_kmh >= 20
), r AS (
    SELECT game_id, player_id, count(*) AS n FROM q GROUP BY game_id, player_id, isl HAVING count(*) >= 25
)
SELECT player_id, count(*) AS runs_absolute, count(DISTINCT game_id) AS n_games_absolute
FROM r GROUP BY player_id
