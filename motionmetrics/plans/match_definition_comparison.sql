-- Per match and trusted player: relative and flat (periods ignored) run counts.
-- uses: relative_runs, frame_speed, player_vmax
WITH rel AS (SELECT game_id, player_id, count(*) AS n FROM relative_runs GROUP BY ALL),
q AS (
    SELECT *, frame_id - row_number() OVER (PARTITION BY game_id, player_id ORDER BY frame_id) AS isl
    FROM frame_speed WHERE player_id <> 'ball' AND speed_kmh >= 20
), ab AS (
    SELECT game_id, player_id, count(*) AS n FROM (
        SELECT game_id, player_id, isl FROM q GROUP BY ALL HAVING count(*) >= 25) GROUP BY ALL
), both_ AS (
    SELECT coalesce(rel.game_id, ab.game_id) AS game_id, coalesce(rel.player_id, ab.player_id) AS player_id,
           coalesce(rel.n, 0) AS runs_relative, coalesce(ab.n, 0) AS runs_absolute
    FROM rel FULL JOIN ab ON rel.game_id = ab.game_id AND rel.player_id = ab.player_id
)
SELECT b.game_id, b.player_id, b.runs_relative, b.runs_absolute, b.runs_relative - b.runs_absolute AS run_delta,
       CASE WHEN b.runs_relative > b.runs_absolute THEN 'gained' WHEN b.runs_relative < b.runs_absolute THEN 'lost'
            ELSE 'unchanged' END AS category
FROM both_ b JOIN player_vmax v USING (player_id) WHERE NOT v.low_confidence
