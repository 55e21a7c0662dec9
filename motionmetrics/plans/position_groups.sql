-- Position group of each player's position code.
-- uses: player_lookup
SELECT player_id, position AS pos_detail,
       CASE
         WHEN position = 'GK' THEN 'GK'
         WHEN position IN ('CB', 'LCB', 'RCB', 'LB', 'RB', 'LWB', 'RWB', 'SW') THEN 'DEF'
         WHEN position IN ('CDM', 'CM', 'LCM', 'RCM', 'CAM', 'LAM', 'RAM', 'LM', 'RM') THEN 'MID'
         WHEN position IN ('LW', 'RW', 'LF', 'RF', 'CF', 'SS', 'ST') THEN 'FWD'
         ELSE 'UNK'
       END AS pos
FROM player_lookup
