-- Qualifying runs of every team's outfield and goalkeeper groups.
-- uses: gold_build, player_lookup, position_groups
SELECT g.game_id, g.player_id, g.start_frame_id, g.period_id, p.team_short, pg.pos, g.peak_speed_kmh,
       g.pct_of_vmax, g.distance_m, g.duration_sec, g.start_x, g.start_y
FROM gold_build g
LEFT JOIN player_lookup p USING (player_id)
LEFT JOIN position_groups pg USING (player_id)
WHERE g.pct_of_vmax >= 0.85 AND p.team_short IS NOT NULL AND pg.pos IN ('GK', 'DEF', 'MID', 'FWD')
