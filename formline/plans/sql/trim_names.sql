-- Every league row with its player name stripped of outer white space.
SELECT rk, season_id, player, (SELECT {trim_name} FROM (SELECT player AS name)) AS player_name FROM league_stats
