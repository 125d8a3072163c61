-- Landed games scored under every rulebook.
SELECT l.player_id, l.game_id, r.name AS rulebook, {score_expr} AS fantasy_pts
FROM ({landed_logs}) l, rulebooks r
