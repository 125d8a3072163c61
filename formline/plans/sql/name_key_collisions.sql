-- Keys of the whole roster carried by two or more player ids.
WITH r AS (
    SELECT DISTINCT player_name, player_id FROM game_logs WHERE player_name IS NOT NULL AND player_id IS NOT NULL
),
k AS (SELECT player_name, player_id, (SELECT {name_key} FROM (SELECT player_name AS name)) AS key FROM r)
SELECT key, count(DISTINCT player_id) AS ids, count(DISTINCT player_name) AS names,
    min(player_id) AS min_id, max(player_id) AS max_id
FROM k GROUP BY key HAVING count(DISTINCT player_id) >= 2
