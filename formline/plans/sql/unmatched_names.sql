-- Sources left out of the crosswalk, with their best 2025 roster candidate (all pairs) and its score.
SELECT c.source_name, c.player_name AS best_name, c.player_id AS best_id,
    CAST(round_even(c.ratio, 0) AS INTEGER) AS match_score
FROM ({roster_candidates}) c
WHERE c.rank = 1 AND c.source_name NOT IN (SELECT source_name FROM ({link_player_names}))
