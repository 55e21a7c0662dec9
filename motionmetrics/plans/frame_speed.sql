-- Speed of every live frame and entity from the previous frame's position.
WITH alive AS (
    SELECT DISTINCT game_id, frame_id, period_id, "timestamp", ball_state, ball_owning_team_id,
           team_id, player_id, x, y, z
    FROM tracking WHERE ball_state = 'alive'
), keyed AS (
    SELECT *, count(*) OVER (PARTITION BY game_id, player_id, frame_id) AS copies FROM alive
), clean AS (
    SELECT * FROM keyed WHERE copies = 1
)
SELECT a.game_id, a.player_id, a.frame_id, a.period_id, a.x, a.y,
       CASE WHEN b.frame_id IS NOT NULL
             AND a.x IS NOT NULL AND a.y IS NOT NULL AND b.x IS NOT NULL AND b.y IS NOT NULL
             AND NOT isnan(a.x) AND NOT isnan(a.y) AND NOT isnan(b.x) AND NOT isnan(b.y)
            THEN least(sqrt((a.x::DOUBLE - b.x::DOUBLE) * (a.x::DOUBLE - b.x::DOUBLE)
                          + (a.y::DOUBLE - b.y::DOUBLE) * (a.y::DOUBLE - b.y::DOUBLE)) * 90.0, 45.0)
       END AS speed_kmh
FROM clean a
LEFT JOIN clean b
  ON a.game_id = b.game_id AND a.player_id = b.player_id AND b.frame_id = a.frame_id - 1
