-- Rows, frames, players and repeated keys per game and overall.
WITH k AS (
    SELECT game_id, player_id, frame_id, count(*) AS n_rows,
           count(DISTINCT (period_id, "timestamp", ball_state, ball_owning_team_id, team_id, x, y, z)) AS versions
    FROM tracking GROUP BY game_id, player_id, frame_id
), per AS (
    SELECT game_id, count(*) AS n_rows, count(DISTINCT (game_id, frame_id)) AS n_frames,
           count(DISTINCT player_id) FILTER (WHERE player_id <> 'ball') AS n_players,
           count(DISTINCT game_id) AS n_games
    FROM tracking GROUP BY ROLLUP (game_id)
), rep AS (
    SELECT game_id, count(*) FILTER (WHERE n_rows > 1) AS n_repeated_keys,
           count(*) FILTER (WHERE versions > 1) AS n_conflicting_keys
    FROM k GROUP BY ROLLUP (game_id)
)
SELECT per.game_id, per.n_rows, per.n_frames, per.n_players, per.n_games,
       coalesce(rep.n_repeated_keys, 0) AS n_repeated_keys, coalesce(rep.n_conflicting_keys, 0) AS n_conflicting_keys
FROM per LEFT JOIN rep ON per.game_id IS NOT DISTINCT FROM rep.game_id
