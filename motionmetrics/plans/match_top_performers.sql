-- The 15 players with the most cohort runs in each match.
-- uses: cohort_runs, player_lookup
WITH per AS (
    SELECT game_id, player_id, count(*) AS runs, round(sum(distance_m), 0) AS total_dist,
           round(max(peak_speed_kmh), 1) AS peak_speed, round(avg(peak_speed_kmh), 1) AS avg_speed,
           round(100 * avg(pct_of_vmax), 1) AS avg_pct_vmax, max(team_short) AS team_short, max(pos) AS pos
    FROM cohort_runs GROUP BY game_id, player_id
), ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY game_id ORDER BY runs DESC, player_id) AS INTEGER) AS rank FROM per
)
SELECT r.game_id, r.rank, r.player_id, p.player_name, r.team_short, r.pos, r.runs, r.total_dist, r.peak_speed,
       r.avg_speed, r.avg_pct_vmax
FROM ranked r LEFT JOIN player_lookup p USING (player_id) WHERE r.rank <= 15
