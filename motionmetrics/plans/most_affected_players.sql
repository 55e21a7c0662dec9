-- The 30 trusted players whose run count changes most between definitions.
-- uses: comparison_mart
SELECT CAST(rk AS INTEGER) AS rank, player_id, player_name, team_name, runs_absolute, runs_relative, run_delta,
       pct_change, category
FROM (SELECT *, row_number() OVER (ORDER BY abs(run_delta) DESC, player_id) AS rk FROM comparison_mart)
WHERE rk <= 30
