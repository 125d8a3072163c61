-- Date text as dates with the calendar season.
SELECT player_id, game_id, CAST(strptime(game_date, '%Y-%m-%d') AS DATE) AS game_date,
    year(CAST(strptime(game_date, '%Y-%m-%d') AS DATE)) AS season, season_id
FROM game_logs
