-- Landed rows per player.
SELECT player_id, count(*) AS games FROM ({landed_logs}) GROUP BY player_id
