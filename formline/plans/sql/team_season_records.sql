-- Win-loss record per team and season.
SELECT team_abbreviation, season, count(*) AS games, sum(win_flag)::BIGINT AS wins,
    count(*) FILTER (WHERE wl = 'L') AS losses,
    count(*) - sum(win_flag) - count(*) FILTER (WHERE wl = 'L') AS other,
    sum(win_flag) / count(*) AS win_pct
FROM ({distinct_team_games}) GROUP BY ALL
