-- Per trusted player, 85% qualifying runs against flat-rule runs.
-- uses: comparison_mart, gold_build, absolute_run_counts
WITH q AS (SELECT player_id, count(*) AS n FROM gold_build WHERE pct_of_vmax >= 0.85 GROUP BY player_id),
b AS (
    SELECT c.player_id, c.vmax_kmh, coalesce(q.n, 0) AS r, coalesce(a.runs_absolute, 0) AS a
    FROM comparison_mart c LEFT JOIN q USING (player_id) LEFT JOIN absolute_run_counts a USING (player_id)
)
SELECT player_id, r AS runs_relative_dynamic, a AS runs_absolute_dynamic, r - a AS run_delta,
       round(100.0 * (r - a) / greatest(a, 1), 1) AS pct_change,
       CASE WHEN r > a THEN 'gained' WHEN r < a THEN 'lost' ELSE 'unchanged' END AS category,
       vmax_kmh * 0.85 AS threshold_at_pct, vmax_kmh * 0.85 - 20 AS threshold_gap, vmax_kmh * 0.85 <= 20 AS above_absolute
FROM b
