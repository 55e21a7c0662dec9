-- Per trusted player: spread of relative runs across tracked games.
-- uses: player_match_summary
SELECT player_id, count(*) AS n_games, sum(runs_relative) AS total_runs, avg(runs_relative) AS mean_runs_per_game,
       stddev_samp(runs_relative) AS stddev_runs_per_game, max(runs_relative) AS best_game_runs,
       min(runs_relative) AS worst_game_runs
FROM player_match_summary WHERE low_confidence = false GROUP BY player_id
