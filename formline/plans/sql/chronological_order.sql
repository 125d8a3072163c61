-- First five landed rows by player, date and game.
SELECT player_id, game_date, game_id, matchup, pts FROM ({landed_logs})
ORDER BY player_id NULLS LAST, game_date NULLS LAST, game_id NULLS LAST LIMIT 5
