-- Best trimmed roster name of all seasons per source name (all pairs); ties to the smallest name.
WITH s AS (SELECT source_name, (SELECT {name_key} FROM (SELECT source_name AS name)) AS a FROM ({source_names})),
names AS (
    SELECT DISTINCT (SELECT {trim_name} FROM (SELECT player_name AS name)) AS best_name
    FROM game_logs WHERE player_name IS NOT NULL
),
r AS (SELECT best_name, (SELECT {name_key} FROM (SELECT best_name AS name)) AS b FROM names),
scored AS (SELECT s.source_name, r.best_name, {key_ratio} AS ratio FROM s CROSS JOIN r),
ranked AS (SELECT *, row_number() OVER (PARTITION BY source_name ORDER BY ratio DESC, best_name) AS rank FROM scored)
SELECT source_name, best_name, ratio AS similarity, CAST(round_even(ratio, 0) AS INTEGER) AS match_score
FROM ranked WHERE rank = 1
