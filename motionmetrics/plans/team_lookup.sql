-- One row per team, named from its earliest match.
-- uses: match_metadata_flat
WITH sides AS (
    SELECT game_id, date, home_team_id AS id, home_team_name AS name, home_team_short AS short FROM match_metadata_flat
    UNION ALL
    SELECT game_id, date, away_team_id, away_team_name, away_team_short FROM match_metadata_flat
), ranked AS (
    SELECT CAST(id AS VARCHAR) AS team_id, name AS team_name, short AS team_short,
           row_number() OVER (PARTITION BY id ORDER BY substr(date, 1, 19) NULLS LAST, CAST(game_id AS HUGEINT)) AS rn
    FROM sides WHERE id IS NOT NULL
)
SELECT team_id, team_name, team_short FROM ranked WHERE rn = 1
