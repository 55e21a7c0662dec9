-- Five position-group metrics scaled to 0-100 across groups.
-- uses: position_profile
WITH l AS (
    SELECT pos, 'avg_runs_per_game' AS metric, avg_runs_per_game AS value FROM position_profile
    UNION ALL SELECT pos, 'avg_vmax', avg_vmax FROM position_profile
    UNION ALL SELECT pos, 'avg_distance', avg_distance FROM position_profile
    UNION ALL SELECT pos, 'avg_intensity', avg_intensity FROM position_profile
    UNION ALL SELECT pos, 'avg_peak_speed', avg_peak_speed FROM position_profile
)
SELECT pos, metric, value,
       round((value - min(value) OVER (PARTITION BY metric))
             / (max(value) OVER (PARTITION BY metric) - min(value) OVER (PARTITION BY metric) + 1e-9) * 100, 1) AS score
FROM l
