-- Distinct team results per date and season.
SELECT DISTINCT team_abbreviation, game_date, wl, year(game_date) AS season,
    CASE WHEN wl = 'W' THEN 1 ELSE 0 END AS win_flag
FROM ({landed_logs})
