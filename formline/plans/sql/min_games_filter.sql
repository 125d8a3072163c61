-- Landed rows of players with at least 10 landed rows.
SELECT player_id, game_id, season_id FROM ({landed_logs})
WHERE player_id IN (SELECT player_id FROM ({landed_logs}) GROUP BY player_id HAVING count(*) >= 10)
