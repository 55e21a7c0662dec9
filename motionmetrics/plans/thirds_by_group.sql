-- Relative run counts per start third and position group.
-- uses: gold_build, position_groups
SELECT CASE WHEN g.start_x <= -17.5 THEN 'Defensive third' WHEN g.start_x <= 17.5 THEN 'Middle third'
            ELSE 'Attacking third' END AS pitch_zone,
       coalesce(pg.pos, 'UNK') AS pos, count(*) AS n_runs
FROM gold_build g LEFT JOIN position_groups pg USING (player_id)
WHERE g.start_x > -53 AND g.start_x <= 53 GROUP BY ALL
