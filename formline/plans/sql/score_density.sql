-- Gaussian kernel density on 200 grid points from min to max.
WITH v AS (SELECT fantasy_pts AS x FROM ({scored_logs}) WHERE fantasy_pts IS NOT NULL),
s AS (SELECT count(*) AS n, stddev_samp(x) * pow(count(*), -0.2) AS h, min(x) AS lo, max(x) AS hi FROM v),
g AS (SELECT i, s.lo + i * (s.hi - s.lo) / 199.0 AS gx FROM range(200) r(i), s)
SELECT CAST(g.i AS INTEGER) AS point, g.gx AS score,
    sum(exp(-((g.gx - v.x) / s.h) * ((g.gx - v.x) / s.h) / 2)) / (s.n * s.h * sqrt(2 * pi())) AS density
FROM g, v, s GROUP BY g.i, g.gx, s.n, s.h
