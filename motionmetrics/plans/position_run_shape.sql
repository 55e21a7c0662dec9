-- Per position group and second since run start: runs still going, mean speed and mean peak.
-- uses: run_speed_profile, position_groups
SELECT coalesce(g.pos, 'UNK') AS pos, p.second, count(*) AS n_runs, avg(p.mean_speed_kmh) AS mean_speed_kmh,
       avg(p.peak_speed_kmh) AS mean_peak_speed_kmh
FROM run_speed_profile p LEFT JOIN position_groups g USING (player_id)
GROUP BY ALL
