-- Similarity of each distinct override pair's keys, and its rounded score.
WITH pairs AS (SELECT DISTINCT source_name, target_name FROM name_overrides),
keyed AS (
    SELECT source_name, target_name,
        (SELECT {name_key} FROM (SELECT source_name AS name)) AS a,
        (SELECT {name_key} FROM (SELECT target_name AS name)) AS b
    FROM pairs
),
scored AS (SELECT source_name, target_name, {key_ratio} AS ratio FROM keyed)
SELECT source_name, target_name, ratio, CAST(round_even(ratio, 0) AS INTEGER) AS score FROM scored
