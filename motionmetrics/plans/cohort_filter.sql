-- The default cohort: grouped positions of every team, at least two games, trusted.
-- uses: player_summary_mart, dynamic_player_summary, position_groups
SELECT m.player_id, m.player_name, m.team_name, m.team_short, g.pos, g.pos_detail, m.games_appeared, m.vmax_kmh,
       m.threshold_kmh, d.threshold_at_pct, d.total_runs_dynamic, d.runs_per_game_dynamic, d.mean_peak_dynamic,
       m.hsr_distance_per_game_m, m.mean_pct_of_vmax_pct, m.tournament_peak_speed_kmh
FROM player_summary_mart m JOIN dynamic_player_summary d USING (player_id)
LEFT JOIN position_groups g USING (player_id)
WHERE m.team_short IS NOT NULL AND g.pos IN ('GK', 'DEF', 'MID', 'FWD') AND m.games_appeared >= 2
  AND NOT m.low_confidence
