-- Delivered rows with all six scoring stats.
SELECT player_id, game_id, scraped_at, pts FROM game_logs
WHERE pts IS NOT NULL AND reb IS NOT NULL AND ast IS NOT NULL AND stl IS NOT NULL AND blk IS NOT NULL
    AND tov IS NOT NULL
