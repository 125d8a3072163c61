-- The ten highest scores, ranked.
SELECT CAST(row_number() OVER (ORDER BY fantasy_pts DESC, game_date, player_id, game_id) AS INTEGER) AS rank,
    player_id, player_name, game_date, matchup, fantasy_pts
FROM ({scored_logs}) WHERE fantasy_pts IS NOT NULL
ORDER BY rank LIMIT 10
