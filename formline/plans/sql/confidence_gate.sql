-- Best 2025 roster candidate per source name (all pairs), accepted at a score of 85 or more.
SELECT source_name, player_name AS best_name, CAST(round_even(ratio, 0) AS INTEGER) AS match_score,
    round_even(ratio, 0) >= 85 AS accepted
FROM ({roster_candidates}) WHERE rank = 1
