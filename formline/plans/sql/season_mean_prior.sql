-- Mean score of the player's earlier rows in the same calendar season.
SELECT player_id, game_id, season,
    avg(fantasy_pts) OVER (PARTITION BY player_id, season ORDER BY game_date, game_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS fpts_season_avg
FROM ({scored_logs})
