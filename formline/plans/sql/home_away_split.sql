-- Per player: mean score at home and away.
SELECT player_id, count(*) FILTER (WHERE is_home = 1) AS home_games,
    count(*) FILTER (WHERE is_home = 0) AS away_games,
    avg(fantasy_pts) FILTER (WHERE is_home = 1) AS home_mean,
    avg(fantasy_pts) FILTER (WHERE is_home = 0) AS away_mean,
    avg(fantasy_pts) FILTER (WHERE is_home = 1) - avg(fantasy_pts) FILTER (WHERE is_home = 0) AS diff
FROM ({scored_logs}) WHERE fantasy_pts IS NOT NULL GROUP BY player_id
