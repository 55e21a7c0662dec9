-- Relative runs with player identity and match details.
-- uses: relative_runs, player_lookup, match_metadata_flat
SELECT r.*, p.player_name, p.team_name, p.team_short, p.position,
       m.date, m.home_team_name, m.away_team_name, m.competition_name, m.stadium_name, m.week
FROM relative_runs r
LEFT JOIN player_lookup p USING (player_id)
LEFT JOIN match_metadata_flat m USING (game_id)
