-- One result per game, as most of its player rows claim it.
WITH parsed AS (
    SELECT game_id, game_date, upper(wl) AS won,
        regexp_extract(matchup, '^([^\s]+) (vs\.?|@) ([^\s]+)$', 1) AS a,
        regexp_extract(matchup, '^([^\s]+) (vs\.?|@) ([^\s]+)$', 2) AS sign,
        regexp_extract(matchup, '^([^\s]+) (vs\.?|@) ([^\s]+)$', 3) AS b
    FROM ({landed_logs})
),
claims AS (
    SELECT game_id, game_date, nullif(CASE WHEN sign = '@' THEN b ELSE a END, '') AS home_team,
        nullif(CASE WHEN sign = '@' THEN a ELSE b END, '') AS away_team,
        nullif(CASE won WHEN 'W' THEN a WHEN 'L' THEN b END, '') AS winner
    FROM parsed
),
dates AS (SELECT game_id, game_date AS v, row_number() OVER (PARTITION BY game_id ORDER BY count(*) DESC, game_date) AS r
    FROM claims GROUP BY game_id, game_date),
homes AS (SELECT game_id, home_team AS v, row_number() OVER (PARTITION BY game_id ORDER BY count(*) DESC, home_team) AS r
    FROM claims WHERE home_team IS NOT NULL GROUP BY game_id, home_team),
aways AS (SELECT game_id, away_team AS v, row_number() OVER (PARTITION BY game_id ORDER BY count(*) DESC, away_team) AS r
    FROM claims WHERE away_team IS NOT NULL GROUP BY game_id, away_team),
winners AS (SELECT game_id, winner AS v, row_number() OVER (PARTITION BY game_id ORDER BY count(*) DESC, winner) AS r
    FROM claims WHERE winner IS NOT NULL GROUP BY game_id, winner)
SELECT c.game_id, d.v AS game_date, h.v AS home_team, a.v AS away_team, w.v AS winner, count(*) AS player_rows,
    count(*) FILTER (c.game_date <> d.v OR c.home_team <> h.v OR c.away_team <> a.v OR c.winner <> w.v) AS conflicting_rows
FROM claims c
JOIN dates d ON d.game_id = c.game_id AND d.r = 1
LEFT JOIN homes h ON h.game_id = c.game_id AND h.r = 1
LEFT JOIN aways a ON a.game_id = c.game_id AND a.r = 1
LEFT JOIN winners w ON w.game_id = c.game_id AND w.r = 1
GROUP BY ALL
