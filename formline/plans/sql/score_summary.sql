-- Count, mean and exact median of landed scores.
SELECT count(fantasy_pts) AS n, avg(fantasy_pts) AS mean, median(fantasy_pts) AS median FROM ({scored_logs})
