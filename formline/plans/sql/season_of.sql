-- Calendar season beside landing season, with a mismatch flag.
SELECT player_id, game_id, season_id, year(game_date) AS season, year(game_date) <> season_id AS mismatch
FROM ({landed_logs})
