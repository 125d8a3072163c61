-- Sources with a hand-made link take its (smallest) target with score 100.
SELECT s.source_name, o.target_name, 100 AS match_score, 'Manual' AS method
FROM ({source_names}) s
JOIN (SELECT source_name, min(target_name) AS target_name FROM name_overrides GROUP BY source_name) o
    USING (source_name)
