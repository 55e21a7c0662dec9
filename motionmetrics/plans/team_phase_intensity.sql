-- Per team and round: scheduled games, relative runs, distance, intensity and runs per scheduled game.
-- uses: relative_runs, player_lookup, match_metadata_export
WITH sides AS (
    SELECT round, home_team_short AS team_short FROM match_metadata_export
    UNION ALL SELECT round, away_team_short FROM match_metadata_export
), sched AS (
    SELECT team_short, round, count(*) AS n_games FROM sides WHERE round IS NOT NULL AND team_short IS NOT NULL
    GROUP BY ALL
), r AS (
    SELECT p.team_short, e.round, count(*) AS n, sum(distance_m) AS dist, 100.0 * avg(pct_of_vmax) AS pct
    FROM relative_runs x LEFT JOIN player_lookup p USING (player_id) LEFT JOIN match_metadata_export e USING (game_id)
    WHERE p.team_short IS NOT NULL AND e.round IS NOT NULL GROUP BY ALL
)
SELECT s.team_short, s.round, s.n_games, coalesce(r.n, 0) AS total_runs, coalesce(r.dist, 0.0) AS total_distance_m,
       r.pct AS mean_pct_of_vmax_pct, coalesce(r.n, 0) / s.n_games AS runs_per_game
FROM sched s LEFT JOIN r USING (team_short, round)
