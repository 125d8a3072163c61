-- Mean score of all the player's earlier rows.
SELECT player_id, game_id,
    avg(fantasy_pts) OVER (PARTITION BY player_id ORDER BY game_date, game_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS history_avg
FROM ({scored_logs})
