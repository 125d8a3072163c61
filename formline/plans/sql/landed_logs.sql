-- Landed game logs: one row per (player_id, game_id) with a player id, the
-- latest scraped_at winning, then the higher pts (null lowest); remaining exact
-- ties go to the greatest remaining columns in table order; game_date as a date.
SELECT * EXCLUDE (game_date, _rn), CAST(strptime(game_date, '%Y-%m-%d') AS DATE) AS game_date
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY player_id, game_id
        ORDER BY scraped_at DESC, pts DESC NULLS LAST, season_id DESC NULLS LAST,
            player_name DESC NULLS LAST, team_id DESC NULLS LAST, team_abbreviation DESC NULLS LAST,
            team_name DESC NULLS LAST, game_date DESC NULLS LAST, matchup DESC NULLS LAST,
            wl DESC NULLS LAST, "min" DESC NULLS LAST, fgm DESC NULLS LAST, fga DESC NULLS LAST,
            fg_pct DESC NULLS LAST, fg3m DESC NULLS LAST, fg3a DESC NULLS LAST, fg3_pct DESC NULLS LAST,
            ftm DESC NULLS LAST, fta DESC NULLS LAST, ft_pct DESC NULLS LAST, oreb DESC NULLS LAST,
            dreb DESC NULLS LAST, reb DESC NULLS LAST, ast DESC NULLS LAST, stl DESC NULLS LAST,
            blk DESC NULLS LAST, tov DESC NULLS LAST, pf DESC NULLS LAST, plus_minus DESC NULLS LAST,
            video_available DESC NULLS LAST) AS _rn
    FROM game_logs WHERE player_id IS NOT NULL
) WHERE _rn = 1
