-- Every landed row with its team's prior same-season win rate.
SELECT l.player_id, l.game_id, l.team_abbreviation, l.game_date, t.team_win_pct
FROM ({landed_logs}) l
LEFT JOIN ({team_win_pct}) t
    ON l.team_abbreviation IS NOT DISTINCT FROM t.team_abbreviation AND l.game_date = t.game_date
