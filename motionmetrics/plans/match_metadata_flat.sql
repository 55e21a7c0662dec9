-- One flat row per distinct match.
SELECT CAST(id AS VARCHAR) AS game_id, date, season,
       competition.id AS competition_id, competition.name AS competition_name,
       stadium.name AS stadium_name,
       homeTeam.id AS home_team_id, homeTeam.name AS home_team_name, homeTeam.shortName AS home_team_short,
       awayTeam.id AS away_team_id, awayTeam.name AS away_team_name, awayTeam.shortName AS away_team_short,
       stadium.pitches[1].length AS pitch_length, stadium.pitches[1].width AS pitch_width,
       fps, week
FROM (SELECT DISTINCT * FROM matches)
