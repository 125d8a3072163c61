-- 40 equal-width bins from min to max score, empty bins included.
WITH v AS (SELECT fantasy_pts AS x FROM ({scored_logs}) WHERE fantasy_pts IS NOT NULL),
s AS (SELECT min(x) AS lo, max(x) AS hi FROM v),
b AS (
    SELECT CASE WHEN s.hi = s.lo THEN 0 ELSE least(floor((x - s.lo) / ((s.hi - s.lo) / 40.0)), 39) END AS bin
    FROM v, s
),
c AS (SELECT bin, count(*) AS cnt FROM b GROUP BY bin)
SELECT CAST(g.i AS INTEGER) AS bin, s.lo + g.i * ((s.hi - s.lo) / 40.0) AS lower,
    s.lo + (g.i + 1) * ((s.hi - s.lo) / 40.0) AS upper, coalesce(c.cnt, 0) AS count
FROM range(40) g(i) CROSS JOIN s LEFT JOIN c ON c.bin = g.i
