-- The 20 trusted players with the highest top speed.
-- uses: player_vmax, player_lookup
WITH t AS (
    SELECT v.*, row_number() OVER (ORDER BY vmax_kmh DESC, player_id) AS rk FROM player_vmax v WHERE NOT low_confidence
)
SELECT CAST(t.rk AS INTEGER) AS rank, t.player_id, p.player_name, p.team_name, t.vmax_kmh, t.frame_count
FROM t LEFT JOIN player_lookup p USING (player_id) WHERE t.rk <= 20
