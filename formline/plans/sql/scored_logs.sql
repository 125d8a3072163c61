-- Landed logs scored under standard_default, with calendar season and home flag.
SELECT l.*, {score_expr} AS fantasy_pts,
    year(l.game_date) AS season,
    CASE WHEN coalesce(contains(l.matchup, ' vs. '), false) THEN 1 ELSE 0 END AS is_home
FROM ({landed_logs}) l, (SELECT weights FROM rulebooks WHERE name = 'standard_default') r
