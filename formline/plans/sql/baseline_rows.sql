-- Golden rows with the three naive predictions, keeping rows where all are present.
SELECT * FROM (
    SELECT *,
        lag(fantasy_pts) OVER (PARTITION BY player_id ORDER BY game_date, game_id) AS last_game,
        fpts_3g_avg AS rolling_3,
        avg(fantasy_pts) OVER (PARTITION BY player_id, season ORDER BY game_date, game_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS season_to_date
    FROM ({golden_table})
) WHERE last_game IS NOT NULL AND rolling_3 IS NOT NULL AND season_to_date IS NOT NULL
    AND fantasy_pts IS NOT NULL
