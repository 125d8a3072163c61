-- Roster size, distinct source names, links made and manual links.
SELECT (SELECT count(*) FROM ({roster_lookup})) AS roster_size,
    (SELECT count(*) FROM ({source_names})) AS source_names,
    (SELECT count(*) FROM ({link_player_names})) AS matched,
    (SELECT count(*) FILTER (WHERE method = 'Manual') FROM ({link_player_names})) AS manual
