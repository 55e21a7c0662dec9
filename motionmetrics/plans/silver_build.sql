-- Player frames tagged against their pooled top speed.
-- uses: frame_speed, player_vmax
SELECT s.game_id, s.player_id, s.frame_id, s.period_id, s.x, s.y, s.speed_kmh,
       v.vmax_kmh, v.speed_threshold_kmh, v.low_confidence,
       coalesce(s.speed_kmh IS NOT NULL AND v.low_confidence = false
                AND s.speed_kmh >= v.speed_threshold_kmh, false) AS is_hsr_frame
FROM frame_speed s LEFT JOIN player_vmax v USING (player_id)
WHERE s.player_id <> 'ball'
