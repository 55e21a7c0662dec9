-- Cohort runs per scheduled game by round and position group.
-- uses: cohort_runs, match_metadata_export
WITH sched AS (SELECT round, count(*) AS n_games FROM match_metadata_export WHERE round IS NOT NULL GROUP BY round),
a AS (SELECT e.round, c.pos, count(*) AS total_runs FROM cohort_runs c LEFT JOIN match_metadata_export e USING (game_id)
      GROUP BY e.round, c.pos)
SELECT a.round, a.pos, a.total_runs, s.n_games,
       CASE WHEN s.n_games > 0 THEN round(a.total_runs / s.n_games, 2) END AS runs_per_game
FROM a LEFT JOIN sched s ON a.round = s.round
