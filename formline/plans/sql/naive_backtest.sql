-- Error of the all-earlier-games mean over every landed row.
WITH p AS (
    SELECT fantasy_pts - avg(fantasy_pts) OVER (PARTITION BY player_id ORDER BY game_date, game_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS e
    FROM ({scored_logs})
)
SELECT count(*) AS n, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse FROM p WHERE e IS NOT NULL
