-- Days since the previous landed game (7 for the first) and the back-to-back flag.
SELECT player_id, game_id, CAST(d AS INTEGER) AS days_rest, CASE WHEN d <= 1 THEN 1 ELSE 0 END AS is_back_to_back
FROM (
    SELECT *, coalesce(datediff('day', lag(game_date) OVER (PARTITION BY player_id ORDER BY game_date, game_id),
        game_date), 7) AS d
    FROM ({landed_logs})
)
