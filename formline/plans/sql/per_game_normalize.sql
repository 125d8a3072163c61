-- Totals flag per season; the seven scoring stats divided by games in totals seasons, else copied.
SELECT l.rk, l.player, l.season_id, t.is_totals,
    CASE WHEN t.is_totals THEN (CASE WHEN l.gp <> 0 THEN l.pts / l.gp END) ELSE l.pts END AS pts_per_game,
    CASE WHEN t.is_totals THEN (CASE WHEN l.gp <> 0 THEN l.reb / l.gp END) ELSE l.reb END AS reb_per_game,
    CASE WHEN t.is_totals THEN (CASE WHEN l.gp <> 0 THEN l.ast / l.gp END) ELSE l.ast END AS ast_per_game,
    CASE WHEN t.is_totals THEN (CASE WHEN l.gp <> 0 THEN l.stl / l.gp END) ELSE l.stl END AS stl_per_game,
    CASE WHEN t.is_totals THEN (CASE WHEN l.gp <> 0 THEN l.blk / l.gp END) ELSE l.blk END AS blk_per_game,
    CASE WHEN t.is_totals THEN (CASE WHEN l.gp <> 0 THEN l.turnovers / l.gp END) ELSE l.turnovers END
        AS tov_per_game,
    CASE WHEN t.is_totals THEN (CASE WHEN l.gp <> 0 THEN l.three_pm / l.gp END) ELSE l.three_pm END
        AS fg3m_per_game
FROM league_stats l JOIN ({season_totals}) t USING (season_id)
