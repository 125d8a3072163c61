-- Holdout (latest 20%) error of each naive predictor.
WITH s AS (
    SELECT *, row_number() OVER (ORDER BY game_date, player_id, game_id) AS rn, count(*) OVER () AS n
    FROM ({baseline_rows})
),
t AS (SELECT * FROM s WHERE rn > floor(0.8 * n))
SELECT 'Baseline_Last_Game' AS predictor, count(*) AS n, avg(abs(fantasy_pts - last_game)) AS mae,
    sqrt(avg((fantasy_pts - last_game) * (fantasy_pts - last_game))) AS rmse FROM t
UNION ALL
SELECT 'Baseline_3G_Rolling', count(*), avg(abs(fantasy_pts - rolling_3)),
    sqrt(avg((fantasy_pts - rolling_3) * (fantasy_pts - rolling_3))) FROM t
UNION ALL
SELECT 'Baseline_Season_To_Date', count(*), avg(abs(fantasy_pts - season_to_date)),
    sqrt(avg((fantasy_pts - season_to_date) * (fantasy_pts - season_to_date))) FROM t
