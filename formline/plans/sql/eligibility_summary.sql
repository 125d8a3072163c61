-- Rows before and after the 10-game threshold, and players removed.
WITH c AS (SELECT player_id, count(*) AS r FROM ({landed_logs}) GROUP BY player_id)
SELECT sum(r)::BIGINT AS rows_before, coalesce(sum(r) FILTER (WHERE r >= 10), 0)::BIGINT AS rows_after,
    count(*) AS players_total, count(*) FILTER (WHERE r < 10) AS players_removed
FROM c
