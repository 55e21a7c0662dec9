-- The 20 trusted players with the most relative runs per game.
-- uses: player_summary_mart
SELECT CAST(rk AS INTEGER) AS rank, player_id, player_name, team_name, position, runs_per_game, total_runs,
       games_appeared, vmax_kmh
FROM (SELECT *, row_number() OVER (ORDER BY runs_per_game DESC, total_runs DESC, player_id) AS rk FROM player_summary_mart)
WHERE rk <= 20
