-- The match list with teams, stadium, week, competition and round.
-- uses: match_metadata_flat
SELECT game_id, date, home_team_name, home_team_short, away_team_name, away_team_short, stadium_name, week,
       competition_name,
       CASE WHEN week <= 3 THEN 'Group Stage' WHEN week >= 4 THEN 'Knockout' END AS round
FROM match_metadata_flat
