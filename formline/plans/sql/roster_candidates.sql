-- Every source name against every 2025 roster row, with keys' similarity, best first per source.
WITH s AS (SELECT source_name, (SELECT {name_key} FROM (SELECT source_name AS name)) AS a FROM ({source_names})),
r AS (SELECT player_name, player_id, (SELECT {name_key} FROM (SELECT player_name AS name)) AS b
    FROM ({roster_lookup})),
scored AS (SELECT s.source_name, r.player_name, r.player_id, {key_ratio} AS ratio FROM s CROSS JOIN r)
SELECT *, row_number() OVER (PARTITION BY source_name ORDER BY ratio DESC, player_id, player_name) AS rank
FROM scored
