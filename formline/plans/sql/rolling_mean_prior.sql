-- Mean score of up to 3 and up to 10 earlier rows per player.
SELECT player_id, game_id,
    avg(fantasy_pts) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS fpts_3g_avg,
    avg(fantasy_pts) OVER (w ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS fpts_10g_avg
FROM ({scored_logs}) WINDOW w AS (PARTITION BY player_id ORDER BY game_date, game_id)
