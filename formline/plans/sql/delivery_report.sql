-- Per season: rows, null ids, exact repeats, player-games and re-fetches.
WITH r AS (
    SELECT season_id, count(*) AS rows, count(*) FILTER (WHERE player_id IS NULL) AS null_ids
    FROM game_logs GROUP BY season_id
),
d AS (SELECT season_id, count(*) AS dn FROM (SELECT DISTINCT * FROM game_logs) GROUP BY season_id),
p AS (
    SELECT season_id, count(*) AS player_games, count(*) FILTER (WHERE f > 1) AS refetched FROM (
        SELECT season_id, player_id, game_id, count(DISTINCT scraped_at) AS f
        FROM game_logs WHERE player_id IS NOT NULL GROUP BY ALL
    ) GROUP BY season_id
)
SELECT r.season_id, r.rows, r.null_ids, r.rows - d.dn AS exact_repeats, coalesce(p.player_games, 0) AS player_games,
    coalesce(p.refetched, 0) AS refetched, coalesce(p.player_games, 0) AS landed
FROM r JOIN d USING (season_id) LEFT JOIN p USING (season_id)
