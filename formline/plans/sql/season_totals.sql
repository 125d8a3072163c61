-- Per season: true when the mean of non-null points exceeds 40.
SELECT season_id, coalesce(avg(pts) > 40, false) AS is_totals FROM league_stats GROUP BY season_id
