-- Team games between a player's first and last appearance, and the runs of those missed.
WITH logs AS (SELECT *, year(game_date) AS season FROM ({landed_logs})),
games AS (
    SELECT team_abbreviation, season, game_id, game_date,
        row_number() OVER (PARTITION BY team_abbreviation, season ORDER BY game_date, game_id) AS number
    FROM (SELECT DISTINCT team_abbreviation, season, game_id, game_date FROM logs)
),
played AS (
    SELECT DISTINCT l.player_id, g.*
    FROM logs l JOIN games g USING (team_abbreviation, season, game_id, game_date)
    WHERE coalesce(l."min", l.pts, l.reb, l.ast, l.stl, l.blk, l.tov) IS NOT NULL
),
spans AS (
    SELECT player_id, season, team_abbreviation, min(number) AS first, max(number) AS last
    FROM played GROUP BY ALL
),
schedule AS (
    SELECT s.player_id, s.season, s.team_abbreviation, g.number, p.number IS NULL AS missed,
        g.number - row_number() OVER (PARTITION BY s.player_id, s.season, s.team_abbreviation, p.number IS NULL ORDER BY g.number) AS run
    FROM spans s
    JOIN games g ON g.team_abbreviation = s.team_abbreviation AND g.season = s.season AND g.number BETWEEN s.first AND s.last
    LEFT JOIN played p ON p.player_id = s.player_id AND p.season = s.season
        AND p.team_abbreviation = s.team_abbreviation AND p.number = g.number
),
runs AS (
    SELECT player_id, season, team_abbreviation, missed, run, count(*) AS n FROM schedule GROUP BY ALL
)
SELECT player_id, season, team_abbreviation, sum(n) AS team_games, coalesce(sum(n) FILTER (NOT missed), 0) AS played,
    coalesce(sum(n) FILTER (missed), 0) AS missed, coalesce(max(n) FILTER (missed), 0) AS longest_absence
FROM runs GROUP BY ALL
