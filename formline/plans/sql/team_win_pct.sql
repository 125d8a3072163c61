-- Share of each team's earlier same-season team games won, per team and date.
WITH per_date AS (
    SELECT team_abbreviation, season, game_date, count(*) AS g, sum(win_flag) AS w
    FROM ({distinct_team_games}) GROUP BY ALL
)
SELECT team_abbreviation, game_date, season,
    coalesce(sum(w) OVER x / sum(g) OVER x, 0.0) AS team_win_pct
FROM per_date
WINDOW x AS (PARTITION BY team_abbreviation, season ORDER BY game_date
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
