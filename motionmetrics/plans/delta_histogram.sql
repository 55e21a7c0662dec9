-- Players per run-change bin and category in the dashboard selection.
-- uses: dynamic_comparison, comparison_mart, position_groups
WITH p AS (
    SELECT d.run_delta, d.category FROM dynamic_comparison d JOIN comparison_mart c USING (player_id)
    LEFT JOIN position_groups g USING (player_id)
    WHERE c.team_short IS NOT NULL AND g.pos IN ('GK', 'DEF', 'MID', 'FWD') AND c.n_games >= 2
), b AS (SELECT min(run_delta) AS lo, max(run_delta) AS hi FROM p),
x AS (
    SELECT CAST(CASE WHEN b.hi = b.lo THEN 0
                     ELSE least(floor((p.run_delta - b.lo) / ((b.hi - b.lo) / 30.0)), 29) END AS INTEGER) AS bin,
           p.category, b.lo, (b.hi - b.lo) / 30.0 AS w
    FROM p, b
)
SELECT bin, category, lo + bin * w AS bin_low, lo + bin * w + w AS bin_high, count(*) AS n_players
FROM x GROUP BY bin, category, lo, w
