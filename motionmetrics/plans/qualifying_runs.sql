-- Runs whose peak reaches 85% of the player's top speed.
-- uses: gold_build
SELECT game_id, player_id, start_frame_id, end_frame_id, period_id, duration_sec, peak_speed_kmh,
       pct_of_vmax, distance_m, team_name, position
FROM gold_build WHERE pct_of_vmax >= 0.85
