-- Relative (library settings) versus flat run counts per trusted player.
-- uses: _library_vmax, _library_runs, absolute_runs
WITH rel AS (SELECT player_id, count(*) AS n FROM _library_runs GROUP BY player_id),
     ab AS (SELECT player_id, count(*) AS n FROM absolute_runs GROUP BY player_id),
     b AS (
        SELECT v.player_id, v.vmax_kmh, v.speed_threshold_kmh AS relative_threshold_kmh,
               coalesce(rel.n, 0) AS runs_relative, coalesce(ab.n, 0) AS runs_absolute
        FROM _library_vmax v LEFT JOIN rel USING (player_id) LEFT JOIN ab USING (player_id)
        WHERE NOT v.low_confidence
     )
SELECT player_id, vmax_kmh, relative_threshold_kmh, runs_relative, runs_absolute,
       runs_relative - runs_absolute AS run_delta,
       CASE WHEN runs_absolute = 0 THEN NULL
            ELSE round(100.0 * (runs_relative - runs_absolute) / runs_absolute, 1) END AS pct_change,
       CASE WHEN runs_relative > runs_absolute THEN 'gained'
            WHEN runs_relative < runs_absolute THEN 'lost' ELSE 'unchanged' END AS category
FROM b
