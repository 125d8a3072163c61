-- Score distribution of landed games and the games threshold's effect.
WITH s AS ({scored_logs}), c AS (SELECT player_id, count(*) AS r FROM s GROUP BY player_id)
SELECT (SELECT count(fantasy_pts) FROM s) AS n_games, (SELECT avg(fantasy_pts) FROM s) AS mean_score,
    (SELECT median(fantasy_pts) FROM s) AS median_score, (SELECT min(fantasy_pts) FROM s) AS min_score,
    (SELECT max(fantasy_pts) FROM s) AS max_score, (SELECT sum(r)::BIGINT FROM c) AS rows_before,
    (SELECT coalesce(sum(r) FILTER (WHERE r >= 10), 0)::BIGINT FROM c) AS rows_after,
    (SELECT count(*) FILTER (WHERE r < 10) FROM c) AS players_removed
