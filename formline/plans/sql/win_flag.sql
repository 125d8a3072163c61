-- 1 for exactly 'W', else 0.
SELECT player_id, game_id, wl, CASE WHEN wl = 'W' THEN 1 ELSE 0 END AS win_flag FROM game_logs
