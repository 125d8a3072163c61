-- League rows under the standard column names.
SELECT rk, player AS player_name, gp AS games_played, pts, three_pm AS fg3m, turnovers AS tov, season_id
FROM league_stats
