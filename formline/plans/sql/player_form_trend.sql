-- Least-squares slope of the score over a player's numbered games of a season.
WITH numbered AS (
    SELECT player_id, season, fantasy_pts,
        row_number() OVER (PARTITION BY player_id, season ORDER BY game_date, game_id) AS game
    FROM ({scored_logs}) WHERE fantasy_pts IS NOT NULL
),
fitted AS (
    SELECT player_id, season, count(*) AS scored_games,
        CASE WHEN count(*) > 1
            THEN (avg(fantasy_pts * game) - avg(fantasy_pts) * avg(game)) / (avg(game * game) - avg(game) * avg(game))
        END AS raw
    FROM numbered GROUP BY ALL
)
SELECT player_id, season, scored_games,
    CASE WHEN abs(raw) < 1e-9 THEN 0.0 ELSE raw END AS slope,
    CASE WHEN abs(raw) < 1e-9 THEN 'flat' WHEN raw > 0 THEN 'rising' WHEN raw < 0 THEN 'falling' END AS trend
FROM fitted
