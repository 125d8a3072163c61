-- Every delivered row scored under standard_default.
SELECT l.player_id, l.game_id, l.scraped_at, {score_expr} AS fantasy_pts
FROM game_logs l, (SELECT weights FROM rulebooks WHERE name = 'standard_default') r
