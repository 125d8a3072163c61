-- Matching keys of every distinct roster and source name.
WITH names AS (
    SELECT DISTINCT 'roster' AS origin, player_name AS name FROM game_logs WHERE player_name IS NOT NULL
    UNION
    SELECT DISTINCT 'source' AS origin, player AS name FROM league_stats WHERE player IS NOT NULL
)
SELECT origin, name, {name_key} AS key FROM names
