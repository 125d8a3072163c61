-- Distinct (name, id) of the 2025 season, both present, names as stored.
SELECT DISTINCT player_name, player_id FROM game_logs
WHERE season_id = 2025 AND player_name IS NOT NULL AND player_id IS NOT NULL
