-- Each distinct override pair with the smallest 2025 roster id carrying its target name.
SELECT o.source_name, o.target_name, r.target_id
FROM (SELECT DISTINCT source_name, target_name FROM name_overrides) o
JOIN (SELECT player_name, min(player_id) AS target_id FROM ({roster_lookup}) GROUP BY player_name) r
    ON r.player_name = o.target_name
