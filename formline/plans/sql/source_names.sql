-- Distinct trimmed, non-empty second-league names.
SELECT DISTINCT source_name FROM (
    SELECT (SELECT {trim_name} FROM (SELECT player AS name)) AS source_name FROM league_stats
) WHERE source_name IS NOT NULL AND source_name <> ''
