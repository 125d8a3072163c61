-- Linked players' 2025 second-league points per game against their 2025 first-league mean points.
WITH links AS (SELECT source_name, target_id FROM ({link_player_names})),
second AS (
    SELECT k.source_name, k.target_id, avg(n.pts_per_game) AS league_pts_per_game
    FROM ({normalize_league_stats}) n JOIN links k ON n.player_name = k.source_name
    WHERE n.season_id = 2025
    GROUP BY k.source_name, k.target_id
),
first AS (
    SELECT player_id AS target_id, count(*) AS first_league_games, avg(pts) AS first_league_pts_mean
    FROM ({landed_logs}) WHERE season_id = 2025 GROUP BY player_id
)
SELECT s.source_name, s.target_id, s.league_pts_per_game, coalesce(f.first_league_games, 0) AS first_league_games,
    f.first_league_pts_mean, s.league_pts_per_game - f.first_league_pts_mean AS diff
FROM second s LEFT JOIN first f USING (target_id)
