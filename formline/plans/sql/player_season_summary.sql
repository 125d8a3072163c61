-- Per player and season: games, score statistics and home share.
WITH s AS ({scored_logs}),
names AS (
    SELECT player_id, season, arg_min(player_name, (-c, player_name)) AS player_name FROM (
        SELECT player_id, season, player_name, count(*) AS c FROM s WHERE player_name IS NOT NULL GROUP BY ALL
    ) GROUP BY ALL
)
SELECT b.player_id, b.season, n.player_name, b.games, b.scored_games, b.mean_score, b.median_score,
    b.max_score, b.home_share
FROM (
    SELECT player_id, season, count(*) AS games, count(fantasy_pts) AS scored_games,
        avg(fantasy_pts) AS mean_score, median(fantasy_pts)::DOUBLE AS median_score, max(fantasy_pts) AS max_score,
        avg(is_home) AS home_share
    FROM s GROUP BY ALL
) b LEFT JOIN names n ON b.player_id IS NOT DISTINCT FROM n.player_id AND b.season = n.season
