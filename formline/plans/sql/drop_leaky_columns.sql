-- Landed rows without in-game stats and outcome metadata.
SELECT season_id, player_id, player_name, team_abbreviation, game_id, game_date, matchup FROM ({landed_logs})
