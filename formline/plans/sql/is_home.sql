-- Home flag from the literal ' vs. ' marker.
SELECT player_id, game_id, matchup, CASE WHEN coalesce(contains(matchup, ' vs. '), false) THEN 1 ELSE 0 END AS is_home
FROM game_logs
