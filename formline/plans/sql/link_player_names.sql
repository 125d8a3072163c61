-- Overrides first, then the best accepted fuzzy candidate (all pairs), resolved to the smallest id.
WITH manual AS ({manual_overrides}),
fuzzy AS (
    SELECT source_name, player_name AS target_name, CAST(round_even(ratio, 0) AS INTEGER) AS match_score,
        'Fuzzy' AS method
    FROM ({roster_candidates})
    WHERE rank = 1 AND round_even(ratio, 0) >= 85 AND source_name NOT IN (SELECT source_name FROM manual)
),
matches AS (SELECT * FROM manual UNION ALL SELECT * FROM fuzzy)
SELECT m.source_name, m.target_name, r.target_id, m.match_score, m.method
FROM matches m
JOIN (SELECT player_name, min(player_id) AS target_id FROM ({roster_lookup}) GROUP BY player_name) r
    ON r.player_name = m.target_name
