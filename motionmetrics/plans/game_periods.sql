-- First and last live frame and live frame count per game and period.
SELECT game_id, period_id, min(frame_id) AS start_frame_id, max(frame_id) AS end_frame_id,
       count(DISTINCT frame_id) AS n_frames
FROM tracking WHERE ball_state = 'alive' GROUP BY game_id, period_id
