-- One row per player from the roster of their earliest game.
-- uses: match_metadata_flat, team_lookup
WITH r AS (SELECT DISTINCT * FROM rosters), ranked AS (
    SELECT r.*, row_number() OVER (
        PARTITION BY r.player_id
        ORDER BY substr(m.date, 1, 19) NULLS LAST, CAST(r.game_id AS HUGEINT)) AS rn
    FROM r LEFT JOIN match_metadata_flat m USING (game_id)
)
SELECT p.player_id, regexp_replace(p.name, '^\s+|\s+$', '', 'g') AS player_name, p.team_id,
       t.team_name, t.team_short, p.jersey_number, p.position, p.is_starter
FROM ranked p LEFT JOIN team_lookup t USING (team_id)
WHERE p.rn = 1
