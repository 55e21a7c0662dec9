-- Distinct roster rows.
SELECT DISTINCT game_id, player_id, name, team_id, jersey_number, position, is_starter FROM rosters
