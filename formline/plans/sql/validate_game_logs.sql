-- Failing delivered rows with the first failed rule.
SELECT player_id, game_id, scraped_at, reason FROM (
    SELECT *, CASE
        WHEN player_id IS NULL THEN 'null_player_id'
        WHEN try_strptime(game_date, '%Y-%m-%d') IS NULL THEN 'bad_date'
        WHEN pts IS NULL OR reb IS NULL OR ast IS NULL OR stl IS NULL OR blk IS NULL OR tov IS NULL
            THEN 'missing_stats'
        WHEN wl IS NULL OR wl NOT IN ('W', 'L') THEN 'bad_result'
        WHEN matchup IS NULL OR NOT (
            (starts_with(matchup, team_abbreviation || ' vs. ') AND length(matchup) > length(team_abbreviation) + 5)
            OR (starts_with(matchup, team_abbreviation || ' @ ') AND length(matchup) > length(team_abbreviation) + 3))
            THEN 'bad_matchup'
        WHEN year(try_strptime(game_date, '%Y-%m-%d')) <> season_id THEN 'season_mismatch'
    END AS reason
    FROM game_logs
) WHERE reason IS NOT NULL
