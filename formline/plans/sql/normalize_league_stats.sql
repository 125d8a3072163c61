-- Standard names, trimmed names, totals flag and per-game values (null without games).
SELECT l.rk, (SELECT {trim_name} FROM (SELECT l.player AS name)) AS player_name, l.gp AS games_played, l.min,
    l.pts, l.fgm, l.fga, l.fg_pct, l.three_pm AS fg3m, l.three_pa, l.three_pct, l.ftm, l.fta, l.ft_pct,
    l.off_reb, l.def_reb, l.reb, l.ast, l.stl, l.blk, l.turnovers AS tov, l.pf, l.scraped_at, l.season_id,
    t.is_totals,
    CASE WHEN l.gp <> 0 THEN (CASE WHEN t.is_totals THEN l.pts / l.gp ELSE l.pts END) END AS pts_per_game,
    CASE WHEN l.gp <> 0 THEN (CASE WHEN t.is_totals THEN l.reb / l.gp ELSE l.reb END) END AS reb_per_game,
    CASE WHEN l.gp <> 0 THEN (CASE WHEN t.is_totals THEN l.ast / l.gp ELSE l.ast END) END AS ast_per_game,
    CASE WHEN l.gp <> 0 THEN (CASE WHEN t.is_totals THEN l.stl / l.gp ELSE l.stl END) END AS stl_per_game,
    CASE WHEN l.gp <> 0 THEN (CASE WHEN t.is_totals THEN l.blk / l.gp ELSE l.blk END) END AS blk_per_game,
    CASE WHEN l.gp <> 0 THEN (CASE WHEN t.is_totals THEN l.turnovers / l.gp ELSE l.turnovers END) END
        AS tov_per_game,
    CASE WHEN l.gp <> 0 THEN (CASE WHEN t.is_totals THEN l.three_pm / l.gp ELSE l.three_pm END) END
        AS fg3m_per_game
FROM league_stats l JOIN ({season_totals}) t USING (season_id)
