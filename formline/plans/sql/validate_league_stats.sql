-- League rows failing a check, with the first failed rule.
WITH r AS (
    SELECT rk, player, season_id,
        CASE
            WHEN (SELECT {trim_name} FROM (SELECT player AS name)) IS NULL
                OR (SELECT {trim_name} FROM (SELECT player AS name)) = '' THEN 'empty_name'
            WHEN gp IS NULL OR gp <= 0 THEN 'bad_games'
            WHEN pts IS NULL THEN 'missing_points'
            WHEN coalesce(pts < 0, false) OR coalesce(reb < 0, false) OR coalesce(ast < 0, false)
                OR coalesce(stl < 0, false) OR coalesce(blk < 0, false) OR coalesce(turnovers < 0, false)
                OR coalesce(three_pm < 0, false) THEN 'negative_stat'
            WHEN coalesce(fg_pct < 0 OR fg_pct > 100, false) OR coalesce(three_pct < 0 OR three_pct > 100, false)
                OR coalesce(ft_pct < 0 OR ft_pct > 100, false) THEN 'bad_percent'
        END AS reason
    FROM league_stats
)
SELECT rk, player, season_id, reason FROM r WHERE reason IS NOT NULL
